"""File lineage from a streaming run's logs, as tables.

A file-sink streaming query keeps two logs per checkpoint: ``sources/0`` (the
input files each batch read) and ``_spark_metadata`` (the output files each
batch committed). Every tenth log file is a ``N.compact`` file that repeats the
entries of all earlier batches. ``log`` here is those logs as a table, one row
per log line: ``checkpoint, log, file_name, line_no, text``; the first line of
each file is a version marker (``v1``), later lines are JSON entries.

All operators are joins and aggregations over these tables, so asking which
input produced which output costs the same for ten batches or ten million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from feedroute.functions import paths as P
from feedroute.operators.ordinal import line_block, ordinal

SOURCE_LOG = "sources/0"
SINK_LOG = "_spark_metadata"

# Declared entry schema of both logs (source entries use path, timestamp and batchId;
# sink entries the rest), so no file is read twice to infer it.
ENTRY_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("timestamp", LongType()),
        StructField("batchId", LongType()),
        StructField("size", LongType()),
        StructField("isDir", BooleanType()),
        StructField("modificationTime", LongType()),
        StructField("blockReplication", IntegerType()),
        StructField("blockSize", LongType()),
        StructField("action", StringType()),
    ]
)


def log_batch_id(file_name):
    """The batch number of a log file name: ``12`` -> 12, ``19.compact`` -> 19."""
    return F.regexp_replace(file_name, r"\.compact$", "").try_cast("bigint")


def manifest_entries(log: DataFrame) -> DataFrame:
    """One row per JSON entry with a path: checkpoint, log, file_name, batch_id,
    entry_no (0-based among the file's entries), path (as written), is_compact,
    and the entry's own fields (source_batch_id, modification_time, size, action)."""
    j = F.from_json(F.col("text"), ENTRY_SCHEMA, {"mode": "PERMISSIVE"})
    entries = log.select("checkpoint", "log", "file_name", "line_no", j.alias("e")).where(F.col("e.path").isNotNull())
    numbered = ordinal(
        entries,
        group=["checkpoint", "log", "file_name"],
        order=["line_no"],
        block=[line_block("line_no")],
        name="__pos",
    )
    return numbered.select(
        "checkpoint",
        "log",
        "file_name",
        log_batch_id(F.col("file_name")).alias("batch_id"),
        (F.col("__pos") - 1).cast("bigint").alias("entry_no"),
        F.col("e.path").alias("path"),
        F.col("file_name").endswith(".compact").alias("is_compact"),
        F.col("e.batchId").alias("source_batch_id"),
        F.col("e.modificationTime").alias("modification_time"),
        F.col("e.size").alias("size"),
        F.col("e.action").alias("action"),
        "line_no",
    )


def first_entries(entries: DataFrame) -> DataFrame:
    """The first entry of each log file: checkpoint, log, batch_id, path."""
    return entries.where(F.col("entry_no") == 0).select("checkpoint", "log", "batch_id", "path")


def logged_inputs(entries: DataFrame, landing: DataFrame) -> DataFrame:
    """Distinct input entries per checkpoint and batch, matched to landed files.

    ``logged_path`` is as written; it is percent-decoded and compared exactly
    with ``landing.path``; ``file_id`` is null when nothing matches.
    """
    src = (
        entries.where(F.col("log") == SOURCE_LOG)
        .select("checkpoint", F.col("source_batch_id").alias("batch_id"), F.col("path").alias("logged_path"))
        .distinct()
        .withColumn("decoded_path", P.percent_decode(F.col("logged_path")))
    )
    files = landing.select(F.col("path").alias("decoded_path"), "file_id")
    return src.join(files, "decoded_path", "left").select("checkpoint", "batch_id", "logged_path", "decoded_path", "file_id")


def batch_inputs(inputs: DataFrame) -> DataFrame:
    """One input per checkpoint and batch (the smallest decoded path when a batch read
    several): checkpoint, batch_id, decoded_path, source_file, file_id."""
    first = F.min_by(F.struct("decoded_path", "file_id"), F.col("decoded_path"))
    return (
        inputs.groupBy("checkpoint", "batch_id")
        .agg(first.alias("i"))
        .select("checkpoint", "batch_id", "i.decoded_path", P.basename(F.col("i.decoded_path")).alias("source_file"), "i.file_id")
    )


def committed_outputs(entries: DataFrame) -> DataFrame:
    """Each distinct committed output path of a checkpoint with its batch.

    A path belongs to the batch of the plain log file holding it; a path found
    only in compact files belongs to the smallest ``N`` of the ``N.compact`` files
    holding it. Columns: checkpoint, route, batch_id, output_path, modification_time.
    """
    sink = entries.where(F.col("log") == SINK_LOG)
    agg = sink.groupBy("checkpoint", F.col("path").alias("output_path")).agg(
        F.min(F.when(~F.col("is_compact"), F.col("batch_id"))).alias("plain"),
        F.min(F.when(F.col("is_compact"), F.col("batch_id"))).alias("compact"),
        F.max("modification_time").alias("modification_time"),
    )
    return agg.select(
        "checkpoint",
        route_of_checkpoint(F.col("checkpoint")).alias("route"),
        F.coalesce("plain", "compact").alias("batch_id"),
        "output_path",
        "modification_time",
    )


def route_of_checkpoint(checkpoint):
    """The route a checkpoint folder serves: its last segment."""
    return P.basename(checkpoint)


def gateway_of_checkpoint(checkpoint):
    """The gateway of a ``<gateway>/out/<route>`` checkpoint folder."""
    return F.regexp_replace(checkpoint, r"/out/[^/]+$", "")


def sink_log_batches(log: DataFrame) -> DataFrame:
    """Batches that have a ``_spark_metadata`` log file (plain or compact): checkpoint, batch_id."""
    return log.where(F.col("log") == SINK_LOG).select("checkpoint", log_batch_id(F.col("file_name")).alias("batch_id")).distinct()


def lineage(committed: DataFrame, inputs: DataFrame) -> DataFrame:
    """Which input produced each committed output: checkpoint, route, batch_id, file_id, output_path."""
    per_batch = batch_inputs(inputs).select("checkpoint", "batch_id", "file_id")
    return committed.join(per_batch, ["checkpoint", "batch_id"], "left").select(
        "checkpoint", "route", "batch_id", "file_id", "output_path"
    )


def lineage_join(committed: DataFrame, inputs: DataFrame) -> DataFrame:
    """Input file name paired with each committed output of the same batch (inner join).

    Columns: checkpoint, batch_id, source_file, output_file, output_path.
    """
    src = inputs.select("checkpoint", "batch_id", P.basename(F.col("decoded_path")).alias("source_file")).distinct()
    return committed.join(src, ["checkpoint", "batch_id"]).select(
        "checkpoint", "batch_id", "source_file", P.basename(F.col("output_path")).alias("output_file"), "output_path"
    )


def latest_outputs(pairs: DataFrame) -> DataFrame:
    """One output per input name and checkpoint: the first output of each batch, the
    highest batch winning. Columns: checkpoint, source_file, batch_id, output_file."""
    per_batch = pairs.groupBy("checkpoint", "batch_id", "source_file").agg(F.min("output_file").alias("output_file"))
    best = F.max_by(F.struct("batch_id", "output_file"), F.col("batch_id"))
    return (
        per_batch.groupBy("checkpoint", "source_file")
        .agg(best.alias("b"))
        .select("checkpoint", "source_file", "b.batch_id", "b.output_file")
    )


def pending_outputs(pairs: DataFrame, listing: DataFrame) -> DataFrame:
    """Lineage rows whose committed part file still exists under its part name."""
    files = listing.where(~F.col("is_dir")).select(F.col("path").alias("output_path"))
    return pairs.join(files, "output_path", "left_semi").select("checkpoint", "batch_id", "source_file", "output_path")


def uncommitted_batches(log: DataFrame, inputs: DataFrame) -> DataFrame:
    """Batches whose input was logged but that have no sink log file: checkpoint, batch_id, file_id."""
    per_batch = batch_inputs(inputs).select("checkpoint", "batch_id", "file_id")
    return per_batch.join(sink_log_batches(log), ["checkpoint", "batch_id"], "left_anti")


def route_progress(log: DataFrame, inputs: DataFrame, committed: DataFrame) -> DataFrame:
    """Per checkpoint: last read batch, last committed batch, distinct inputs and outputs."""
    checkpoints = log.select("checkpoint").distinct()
    read = inputs.groupBy("checkpoint").agg(
        F.max("batch_id").alias("last_read_batch"), F.count_distinct("decoded_path").alias("n_inputs")
    )
    done = sink_log_batches(log).groupBy("checkpoint").agg(F.max("batch_id").alias("last_committed_batch"))
    outs = committed.groupBy("checkpoint").agg(F.count(F.lit(1)).alias("n_outputs"))
    return (
        checkpoints.join(read, "checkpoint", "left")
        .join(done, "checkpoint", "left")
        .join(outs, "checkpoint", "left")
        .select(
            "checkpoint",
            "last_read_batch",
            "last_committed_batch",
            F.coalesce("n_inputs", F.lit(0)).alias("n_inputs"),
            F.coalesce("n_outputs", F.lit(0)).alias("n_outputs"),
        )
    )


def unread_input_files(landing: DataFrame, inputs: DataFrame, routes=("usage", "topup")) -> DataFrame:
    """Read-eligible files of each gateway that a route's stream never logged as input.

    Every gateway with read files has one checkpoint per route
    (``<gateway>/out/<route>``). Columns: checkpoint, file_id, path, landed_at.
    """
    from feedroute.operators.files import read_files

    files = read_files(landing)
    route_names = F.array(*[F.lit(r) for r in routes])
    candidates = files.select("gateway", F.explode(route_names).alias("route"), "file_id", "path", "landed_at").select(
        F.concat_ws("/", "gateway", F.lit("out"), "route").alias("checkpoint"), "file_id", "path", "landed_at"
    )
    logged = inputs.select("checkpoint", F.col("decoded_path").alias("path")).distinct()
    return candidates.join(logged, ["checkpoint", "path"], "left_anti").select("checkpoint", "file_id", "path", "landed_at")
