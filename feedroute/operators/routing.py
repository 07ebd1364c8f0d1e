"""Route records by their tag.

Routes are ordered ``(name, tag)`` pairs; the first route whose tag equals the
record's ``Type`` exactly (case-sensitive) wins. Null tags never match. Rows no
route claims are dropped unless a fallback route is named. Routing is a
projection and a filter: no shuffle, and an equality filter on ``Type`` reaches
the scan when the input is a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute import FIELDS
from feedroute.functions.records import field_arrays, strip_cr
from feedroute.operators.parsing import parsed_record


DEFAULT_ROUTES: tuple[tuple[str, str], ...] = (("usage", "USAGE"), ("topup", "TOPUP"))
KNOWN_TAGS = tuple(tag for _, tag in DEFAULT_ROUTES)


def route_of(routes: Sequence[tuple[str, str]] = DEFAULT_ROUTES, column: str = "Type", fallback: str | None = None) -> Column:
    """The route name of a row: first matching route, else ``fallback`` (null when none)."""
    expr = None
    for name, tag in routes:
        cond = F.col(column) == F.lit(tag)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(fallback)) if fallback is not None else expr


def filter_type(df: DataFrame, value: str, column: str = "Type") -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def split_routes(
    df: DataFrame,
    routes: Sequence[tuple[str, str]] = DEFAULT_ROUTES,
    fallback: str = "other",
    column: str = "Type",
) -> DataFrame:
    """Every row with exactly one ``route``: the first match, else ``fallback``."""
    return df.withColumn("route", route_of(routes, column, fallback))


def route_records(df: DataFrame, routes: Sequence[tuple[str, str]] = DEFAULT_ROUTES, column: str = "Type") -> DataFrame:
    """Only rows some route claims, with their ``route``; others are dropped.

    The tag filter is an ``IN`` on ``Type`` so it can be pushed to a scan.
    """
    tags = [tag for _, tag in routes]
    return df.where(F.col(column).isin(tags)).withColumn("route", route_of(routes, column))


def validation_status(known_tags: Sequence[str] = KNOWN_TAGS) -> Column:
    """``malformed`` (not six fields) first, then ``ok`` for a known tag, else ``unknown_type``."""
    return (
        F.when(F.col("field_count") != 6, F.lit("malformed"))
        .when(F.col("Type").isin(list(known_tags)), F.lit("ok"))
        .otherwise(F.lit("unknown_type"))
    )


def quarantine(
    parsed: DataFrame,
    routes: Sequence[tuple[str, str]] = DEFAULT_ROUTES,
    name: str = "quarantine",
) -> DataFrame:
    """Malformed rows go to the quarantine route with their raw text; well-formed rows
    are routed by tag (unclaimed ones dropped) and carry a null ``raw_line``.

    ``parsed`` must have ``field_count`` and ``raw_line`` (see ``parse_with_raw``).
    """
    route = F.when(F.col("field_count") != 6, F.lit(name)).otherwise(route_of(routes))
    raw = F.when(F.col("field_count") != 6, F.col("raw_line"))
    out = parsed.select(*[c for c in parsed.columns if c not in ("raw_line",)], route.alias("route"), raw.alias("__raw"))
    return out.where(F.col("route").isNotNull()).withColumnRenamed("__raw", "raw_line")


def mended(lines: DataFrame, name: str = "quarantine") -> DataFrame:
    """``lines`` (file_id, line_no, raw_line) with ``outcome`` and the six fields.

    A line is mended if it has six fields once tabs separate them as spaces do and white
    space around the line is ignored. Its outcome is then its route, or ``dropped`` if no
    route claims it; other lines stay in quarantine. Only routed lines carry fields.
    """
    text = F.regexp_replace(strip_cr(F.col("raw_line")), r"^[ \t]+|[ \t]+\z", "")
    quoted, plain = field_arrays(text, " \t")
    split = lines.select("file_id", "line_no", "raw_line", quoted.alias("__q"), plain.alias("__p"))
    parsed = split.select("file_id", "line_no", "raw_line", parsed_record(F.col("__q"), F.col("__p")))
    outcome = F.when(F.col("malformed"), F.lit(name)).otherwise(route_of(fallback="dropped"))
    routed = F.col("outcome").isin([r for r, _ in DEFAULT_ROUTES])
    return parsed.withColumn("outcome", outcome).select(
        "file_id", "line_no", "raw_line", "outcome", *(F.when(routed, F.col(f)).alias(f) for f in FIELDS)
    )


def query_view(spark: SparkSession, df: DataFrame, view: str, sql: str, **params) -> DataFrame:
    """Register ``df`` as a temporary view and run a parameterised SELECT over it.

    Parameters are bound as named markers (``:name``), never pasted into the text.
    """
    df.createOrReplaceTempView(view)
    return spark.sql(sql, args=params)
