"""Profiles of the parsed feed per gateway: tags, duplicates, shapes, sketches.

Most reports aggregate first per file (a partial aggregation inside each task),
then join the small per-file result to the landing table for the gateway, and
aggregate again. The join therefore carries one row per file and key, not one
per line, and a hot subscriber or a huge file never lands in a single task.
Repeated records have no small per-file result; there the file table goes to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute import FIELDS
from feedroute.operators.files import read_files
from feedroute.operators.joins import join_bounded
from feedroute.operators.parsing import parse_lines
from feedroute.operators.routing import KNOWN_TAGS


def _read_parsed(landing: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    files = read_files(landing).select("file_id", "gateway")
    return files, parse_lines(lines.select("file_id", "line"), keep=["file_id"])


def unmatched_tag_summary(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per gateway and dropped tag (null is its own tag): rows and files holding it."""
    files, parsed = _read_parsed(landing, lines)
    per_file = (
        parsed.where(~F.col("Type").isin(list(KNOWN_TAGS)) | F.col("Type").isNull())
        .groupBy("file_id", "Type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_file.join(files, "file_id")
        .groupBy("gateway", F.col("Type").alias("tag"))
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))
    )


def duplicate_lines_report(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Records occurring more than once in a gateway's read files (nulls equal).

    Counted per file first, so a record that fills a large share of the lines is one
    row per task and file before any shuffle.
    """
    files, parsed = _read_parsed(landing, lines)
    per_file = join_bounded(parsed, files, "file_id").groupBy("gateway", *FIELDS, "file_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("gateway", *FIELDS)
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("n_files"))
        .where(F.col("copies") > 1)
    )


def lines_by_field_count(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per gateway and field count: records and distinct files with that shape."""
    files, parsed = _read_parsed(landing, lines)
    per_file = parsed.groupBy("file_id", "field_count").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.join(files, "file_id")
        .groupBy("gateway", "field_count")
        .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_files"))
    )


def approx_distinct_record_ids(routed: DataFrame, landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per gateway and route: HyperLogLog estimate of distinct non-null record ids (C2 as text).

    One sketch per file and route is built where the rows are (a partial
    aggregation), joined to the small file table for the gateway, and the
    sketches are merged per gateway. No row-level join or shuffle of ids is
    needed, and the same per-file sketches can be kept and merged batch by
    batch. ``lg_k`` 14 gives about 1% error, well inside 5%.
    """
    files = read_files(landing).select("file_id", "gateway")
    lg_k = 14 if rsd >= 0.008 else 16
    per_file = routed.where(F.col("C2").isNotNull()).groupBy("file_id", "route").agg(F.hll_sketch_agg("C2", lg_k).alias("s"))
    return (
        per_file.join(files, "file_id")
        .groupBy("gateway", "route")
        .agg(F.hll_union_agg("s", True).alias("s"))
        .select("gateway", "route", F.hll_sketch_estimate("s").cast("double").alias("approx_distinct"))
    )


def approx_lines_per_file_quantiles(landing: DataFrame, stats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per gateway: read files and the approximate 50th, 90th and 99th percentile
    of records per file (0 for files without records)."""
    files = read_files(landing).select("file_id", "gateway")
    n = files.join(stats.select("file_id", "n_records"), "file_id", "left").select(
        "gateway", F.coalesce(F.col("n_records"), F.lit(0)).alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (
        n.groupBy("gateway")
        .agg(F.count(F.lit(1)).alias("n_files"), q.alias("q"))
        .select(
            "gateway",
            "n_files",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


# An amount: up to 18 digits, a dot and two more, maybe negative.
AMOUNT = r"^-?[0-9]{1,18}\.[0-9]{2}\z"


def subscriber_balances(routed: DataFrame) -> DataFrame:
    """Per subscriber (C3, null included): records and sums of amounts (C5) by route.

    Records equal in all six fields count once, however often they were delivered. What
    isn't a valid amount adds nothing and is counted in ``n_bad_amount``. Sums are exact.
    """
    records = routed.select("route", *FIELDS).distinct()
    amount = F.when(F.col("C5").rlike(AMOUNT), F.col("C5").cast("decimal(20,2)"))
    records = records.select("route", F.col("C3").alias("subscriber"), amount.alias("amount"))
    of = lambda route: F.coalesce(F.sum(F.when(F.col("route") == route, F.col("amount"))), F.lit(0)).cast("decimal(38,2)")
    return (
        records.groupBy("subscriber")
        .agg(
            F.count_if(F.col("route") == "usage").alias("n_usage"),
            F.count_if(F.col("route") == "topup").alias("n_topup"),
            F.count_if(F.col("amount").isNull()).alias("n_bad_amount"),
            of("usage").alias("used"),
            of("topup").alias("topped_up"),
        )
        .withColumn("balance", (F.col("topped_up") - F.col("used")).cast("decimal(38,2)"))
    )
