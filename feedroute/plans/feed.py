"""Jobs over the parsed feed: parsing, routing, validation and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute import FIELDS, fs
from feedroute.operators import files as fo
from feedroute.operators import profiling as pr
from feedroute.operators.parsing import parse_lines, parse_with_raw
from feedroute.operators.routing import (
    filter_type,
    mended,
    quarantine,
    query_view,
    route_records,
    split_routes,
    validation_status,
)
from feedroute.session import checkpoint_root, work_dir
from feedroute.sinks.lines import QUARANTINE, landed_quarantine, read_lines, write_lines, write_mended
from feedroute.sources.tables import Tables

TOPUP_VIEW_SQL = "SELECT file_id, line_no, Type, C2, C3, C4, C5, C6 FROM {view} WHERE Type = :tag"


def parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank line of every file as a record: file_id, line_no, six fields,
    field_count, malformed."""
    return parse_lines(Tables(spark, folder).feed_lines)


def read_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records of the files the stream reads (hidden and in-flight files left out)."""
    t = Tables(spark, folder)
    return parse_lines(fo.read_lines(t.landing_files, t.feed_lines))


def routed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Routed records of all read files: file_id, line_no, route, six fields."""
    return route_records(read_parsed(spark, folder)).select("file_id", "line_no", "route", *FIELDS)


def parse_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_feed(spark, folder)


def filter_by_type(spark: SparkSession, folder: str, value: str = "USAGE", column: str = "Type") -> DataFrame:
    return filter_type(parsed_feed(spark, folder), value, column).select("file_id", "line_no", *FIELDS)


def sql_view_over_feed(spark: SparkSession, folder: str, tag: str = "TOPUP", view: str = "feed") -> DataFrame:
    return query_view(spark, parsed_feed(spark, folder), view, TOPUP_VIEW_SQL.format(view=view), tag=tag)


def split_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return split_routes(read_parsed(spark, folder)).select("file_id", "line_no", "route", *FIELDS)


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_with_raw(Tables(spark, folder).feed_lines)
    return parsed.select("file_id", "line_no", validation_status().alias("status"), "raw_line")


def route_feed_backfill(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Route all landed lines into ``out`` (default: a new folder), in place of what an
    earlier backfill left there, and read them back."""
    out = out or work_dir(spark, "backfill")
    fs.check_apart(spark, folder, out)
    write_lines(routed_feed(spark, folder), out)
    return read_lines(spark, out).drop("raw_line")


def route_with_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Like ``route_feed_backfill``, with malformed lines kept in quarantine as they arrived."""
    out = out or work_dir(spark, "quarantine")
    fs.check_apart(spark, folder, out)
    t = Tables(spark, folder)
    parsed = parse_with_raw(fo.read_lines(t.landing_files, t.feed_lines))
    write_lines(quarantine(parsed), out)
    return read_lines(spark, out)


def mend_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Deliver the lines quarantined in ``out`` that only had wrong separators; the rest stays.

    Returns what became of each line: file_id, line_no, raw_line, outcome, six fields.
    """
    checkpoint_root(spark)
    held = read_lines(spark, out).where(F.col("route") == QUARANTINE).select("file_id", "line_no").checkpoint()
    lines = mended(landed_quarantine(spark, out)).checkpoint()
    write_mended(lines.where(F.col("outcome") != QUARANTINE).withColumnRenamed("outcome", "route"), out)
    return lines.join(held, ["file_id", "line_no"], "left_semi")


def reroute_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Route the landed lines, then mend the quarantine and deliver what can be."""
    out = work_dir(spark, "mended")
    route_with_quarantine(spark, folder, out)
    return mend_quarantine(spark, out)


def subscriber_balances(spark: SparkSession, folder: str) -> DataFrame:
    """What each subscriber topped up and used, each distinct record counted once."""
    return pr.subscriber_balances(routed_feed(spark, folder))


def route_counts_per_file(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fo.route_counts_per_file(t.landing_files, t.feed_lines)


def unmatched_tag_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pr.unmatched_tag_summary(t.landing_files, t.feed_lines)


def duplicate_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pr.duplicate_lines_report(t.landing_files, t.feed_lines)


def lines_by_field_count(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pr.lines_by_field_count(t.landing_files, t.feed_lines)


def approx_distinct_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pr.approx_distinct_record_ids(routed_feed(spark, folder), t.landing_files)


def approx_lines_per_file_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pr.approx_lines_per_file_quantiles(t.landing_files, fo.file_line_stats(t.feed_lines))


def stream_delimited_lines(routed: DataFrame) -> DataFrame:
    """route and the canonical output line of each routed row."""
    from feedroute.functions.records import write_record

    return routed.select("route", write_record().alias("line"))


