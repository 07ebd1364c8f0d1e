"""Routed lines that keep their place in the input, with a quarantine whose lines can be mended.

``<out>/landed/route=<name>/`` holds the lines as they were routed, ``<out>/mended/route=<name>/``
what became of quarantined ones. Both are plain Parquet, each written in one go in place of
what it held. Mending starts from the landed lines every time, so a run that failed is done
over, and a second run delivers nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute import FIELDS

QUARANTINE = "quarantine"
SCHEMA = "file_id long, line_no long, " + ", ".join(f"{f} string" for f in FIELDS) + ", raw_line string, route string"


def _write(rows: DataFrame, folder: str) -> None:
    rows.select("file_id", "line_no", *FIELDS, "raw_line", "route").write.mode("overwrite").partitionBy("route").parquet(folder)


def write_lines(rows: DataFrame, out: str) -> None:
    """Write rows (file_id, line_no, route, six fields, maybe raw_line) in place of all
    that ``out`` held of this layout, also of a route that is now empty."""
    if "raw_line" not in rows.columns:
        rows = rows.withColumn("raw_line", F.lit(None).cast("string"))
    _write(rows.sparkSession.createDataFrame([], SCHEMA), f"{out}/mended")
    _write(rows, f"{out}/landed")


def write_mended(rows: DataFrame, out: str) -> None:
    """Write the quarantined lines that left quarantine, in place of an earlier mending."""
    _write(rows.withColumn("raw_line", F.lit(None).cast("string")), f"{out}/mended")


def landed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The lines that were quarantined when they were routed."""
    return spark.read.schema(SCHEMA).parquet(f"{out}/landed").where(F.col("route") == QUARANTINE)


def read_lines(spark: SparkSession, out: str) -> DataFrame:
    """file_id, line_no, route, six fields and raw_line: each route's lines, and what is still
    in quarantine."""
    landed, mended = (spark.read.schema(SCHEMA).parquet(f"{out}/{part}") for part in ("landed", "mended"))
    held = landed_quarantine(spark, out).join(mended.select("file_id", "line_no"), ["file_id", "line_no"], "left_anti")
    rows = landed.where(F.col("route") != QUARANTINE).unionByName(mended.where(F.col("route") != "dropped")).unionByName(held)
    return rows.select("file_id", "line_no", "route", *FIELDS, "raw_line")
