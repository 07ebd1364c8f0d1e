"""Malformed lines kept aside with their raw text, so that they can be mended and routed later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute.operators.parsing import parse_with_raw


def write_quarantine(raw: DataFrame, folder: str, mode: str = "append") -> None:
    """Write the raw lines (``source_path``, ``line``) that don't have six fields, as JSON.

    JSON keeps every character of a line, also tabs, quotes and trailing spaces.
    """
    parsed = parse_with_raw(raw, keep=["source_path"]).where("field_count <> 6")
    parsed.select("source_path", "field_count", "raw_line").write.mode(mode).json(folder)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The lines kept in ``folder``: source_path, field_count and the line as it arrived."""
    return spark.read.schema("source_path string, field_count int, raw_line string").json(folder).select(
        "source_path", "field_count", F.col("raw_line").alias("line")
    )
