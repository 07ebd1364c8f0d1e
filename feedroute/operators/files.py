"""Audits of landed input files: which are read, hidden, old, empty or redelivered.

``landing`` has one row per landed file: ``file_id, path, size_bytes,
modified_at, landed_at``. ``lines`` has one row per physical line:
``file_id, line_no, line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.functions import paths as P
from feedroute.functions.records import field_arrays, strip_cr
from feedroute.operators.joins import join_bounded
from feedroute.operators.parsing import parsed_record
from feedroute.operators.routing import KNOWN_TAGS
from feedroute.session import checkpoint_root


def with_file_keys(landing: DataFrame) -> DataFrame:
    """Add ``gateway``, ``file_name`` and ``is_read`` to the landing table."""
    return landing.withColumns(
        {"gateway": P.gateway(F.col("path")), "file_name": P.basename(F.col("path")), "is_read": P.is_read(F.col("path"))}
    )


def read_files(landing: DataFrame) -> DataFrame:
    """Landed files the stream reads (not hidden, not in flight)."""
    return with_file_keys(landing).where("is_read")


# File ids alone are 8 bytes a row, so more of them fit in a broadcast.
ID_BROADCAST_ROWS = 2_000_000


def read_lines(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the files the stream reads.

    Lines of unknown files are kept out too (an inner semi join on the read
    files); the file table is broadcast after a size check, so the lines are
    never shuffled for this filter.
    """
    ids = read_files(landing).select("file_id")
    return join_bounded(lines, ids, "file_id", "left_semi", max_rows=ID_BROADCAST_ROWS)


def path_basename(landing: DataFrame) -> DataFrame:
    """``file_id, path, file_name``: the last path segment, unchanged."""
    return landing.select("file_id", "path", P.basename(F.col("path")).alias("file_name"))


def skipped_hidden_files(landing: DataFrame) -> DataFrame:
    """Files the stream never reads, with the reason (underscore, dot, copying)."""
    return landing.select("file_id", "path", P.hidden_reason(F.col("path")).alias("reason")).where(F.col("reason").isNotNull())


def files_beyond_default_age(landing: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Read files modified more than ``max_age_days`` before the newest read file of their gateway.

    Spark's file source, with default settings, ignores files older than its
    ``maxFileAge`` (7 days) measured from the newest file it has seen. The newest
    time per gateway is a grouped max joined back (a small table), not a window,
    so a gateway with many files is never one task.
    """
    files = read_files(landing)
    newest = files.groupBy("gateway").agg(F.max("modified_at").alias("newest"))
    age_us = F.unix_micros(F.col("newest")) - F.unix_micros(F.col("modified_at"))
    return (
        files.join(newest, "gateway")
        .where(F.col("modified_at") < F.col("newest") - F.expr(f"INTERVAL {int(max_age_days)} DAYS"))
        .select("file_id", "path", "modified_at", F.floor(age_us / F.lit(86_400_000_000)).cast("bigint").alias("age_days"))
    )


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Per file: physical lines, blank lines and parsed records by tag and shape.

    One scan of the lines with a partial (map-side) aggregation, so a huge file is
    combined inside each task before the shuffle.
    """
    text = strip_cr(F.col("line"))
    quoted, plain = field_arrays(text)
    split = lines.select("file_id", (text != "").alias("filled"), quoted.alias("__q"), plain.alias("__p"))
    parsed = split.select("file_id", "filled", parsed_record(F.col("__q"), F.col("__p")))
    return parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("filled")).alias("n_blank"),
        F.count_if("filled").alias("n_records"),
        F.count_if(F.col("Type") == KNOWN_TAGS[0]).alias("n_usage"),
        F.count_if(F.col("Type") == KNOWN_TAGS[1]).alias("n_topup"),
        F.count_if(F.col("filled") & F.col("malformed")).alias("n_malformed"),
    )


def route_counts_per_file(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per read file: records, records per route, others, malformed and blank lines."""
    stats = file_line_stats(lines)
    out = read_files(landing).select("file_id", "path").join(stats, "file_id", "left").fillna(
        0, ["n_lines", "n_blank", "n_records", "n_usage", "n_topup", "n_malformed"]
    )
    return out.select(
        "file_id",
        "path",
        "n_records",
        "n_usage",
        "n_topup",
        (F.col("n_records") - F.col("n_usage") - F.col("n_topup")).alias("n_other"),
        "n_malformed",
        "n_blank",
    )


def empty_input_files(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Read files that yield no record: no lines, or only blank lines."""
    stats = file_line_stats(lines)
    return (
        read_files(landing)
        .join(stats, "file_id", "left")
        .where(F.coalesce(F.col("n_records"), F.lit(0)) == 0)
        .select("file_id", "path", "size_bytes", F.coalesce(F.col("n_lines"), F.lit(0)).alias("n_lines"))
    )


def landing_volume_per_day(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per gateway and landing day: files, read files, bytes and records of read files."""
    stats = file_line_stats(lines).select("file_id", "n_records")
    files = with_file_keys(landing).withColumn("day", P.landing_day(F.col("path")))
    return (
        files.join(stats, "file_id", "left")
        .groupBy("gateway", "day")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_if("is_read").alias("n_read"),
            F.sum("size_bytes").alias("bytes"),
            F.coalesce(F.sum(F.when(F.col("is_read"), F.col("n_records"))), F.lit(0)).alias("n_records"),
        )
    )


def redelivered_files(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Files a gateway received again with identical content, and their original.

    Each file gets a content fingerprint: its line count, its byte count and two
    independent 64-bit hashes, each the XOR over its lines of a hash of
    (line number, text). XOR is order-free, so the fingerprint is a plain
    aggregation (no sort, no group held in one task) while still depending on
    every line's position. Files with equal fingerprints in one gateway form a
    group of copies; the original is the earliest landed (unknown landing time
    first), then earliest modified, then lowest id. Every reported copy is then
    checked line by line against its original, so a hash collision can never
    report a false copy.
    """
    prints = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.length("line").cast("bigint")).alias("n_chars"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64("line", "line_no", F.lit("copy"))).alias("h2"),
    )
    files = with_file_keys(landing).join(prints, "file_id")
    key = ["gateway", "n_lines", "n_chars", "h1", "h2"]
    rank = F.struct(F.col("landed_at").isNotNull(), "landed_at", "modified_at", "file_id")
    originals = files.groupBy(*key).agg(
        F.min_by(F.struct(F.col("file_id").alias("original_file_id"), F.col("path").alias("original_path")), rank).alias("o"),
        F.count(F.lit(1)).alias("n"),
    ).where("n > 1")
    pairs = (
        files.join(originals, key)
        .where(F.col("file_id") != F.col("o.original_file_id"))
        .select("file_id", "path", "o.original_file_id", "o.original_path", "n_lines")
    )
    checkpoint_root(lines.sparkSession)
    pairs = pairs.checkpoint()
    # Line-by-line check of each copy against its original only (never all pairs);
    # lines of other files are dropped where they are read, not shuffled.
    copy_lines = join_bounded(lines, pairs.select("file_id", "original_file_id"), "file_id")
    original_ids = pairs.select(F.col("original_file_id").alias("file_id")).distinct()
    orig_lines = join_bounded(lines, original_ids, "file_id", "left_semi").select(
        F.col("file_id").alias("original_file_id"), "line_no", F.col("line").alias("orig_line")
    )
    differing = (
        copy_lines.join(orig_lines, ["original_file_id", "line_no"], "left")
        .where(~F.col("line").eqNullSafe(F.col("orig_line")))
        .select("file_id")
        .distinct()
    )
    return pairs.join(differing, "file_id", "left_anti")
