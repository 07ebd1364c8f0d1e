"""Finish the names of a stopped run's output: part files become files named after their input.

A file-sink stream leaves ``part-...`` files in its route folder and lists the committed ones in
``_spark_metadata``. ``finish_names`` gives each committed batch one file named after the batch's
input (``naming_pieces`` says what goes into it) and replaces the commit records by ones that
list the finished files, so that ``spark.read.text(<route folder>)`` returns exactly their lines:

1. list the folder, decide every move and write the decisions to ``<staging>/moves``;
2. carry the moves out. A batch with one part file needs a rename only; the parts of a batch with
   several are set aside and joined by Spark, one task for each named file;
3. write the new commit records beside the old ones and swap the two.

Nothing is deleted: part files that went into another file, that a later batch outdid or that are
empty, replaced named files and the old records end up under ``<staging>``. A move is skipped once
its destination exists, so a run that was interrupted anywhere is completed by calling it again
with the same ``staging``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute import fs
from feedroute.functions import paths as P
from feedroute.operators import lineage as ln
from feedroute.operators.delivery import named_files, naming_pieces
from feedroute.operators.ordinal import ordinal
from feedroute.session import checkpoint_root
from feedroute.sources.logs import read_stream_log

MOVES = "kind string, src string, dst string, final_path string"


def plain(path: Column) -> Column:
    """A logged file URI as the path that folder listings show."""
    return F.regexp_replace(P.percent_decode(path), "^file:/+", "file:/")


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder, its commit records not followed. Spark leaves out empty files once rows are read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder}/*")


def listed(files: DataFrame) -> DataFrame:
    """path, uri, size and modified_at of the files that hold something; none is opened."""
    return files.select("path", F.col("_metadata.file_path").alias("uri"), F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"))


def planned_moves(spark: SparkSession, folder: str, staging: str) -> DataFrame:
    """What becomes of each file: ``(kind, src, dst, final_path)``.

    ``keep`` stays, ``name`` gets its final name, ``join`` becomes part of a final file, and
    ``aside`` leaves the folder.
    """
    log = read_stream_log(spark, folder, ln.SOURCE_LOG).union(read_stream_log(spark, folder, ln.SINK_LOG))
    entries = ln.manifest_entries(log).checkpoint()
    inputs = ln.logged_inputs(entries, spark.createDataFrame([], "path string, file_id long"))
    committed = ln.committed_outputs(entries).withColumn("output_path", plain(F.col("output_path")))
    # files named by an earlier call are recorded together; each belongs to the last batch of its name until then
    named = named_files(inputs).select("checkpoint", F.col("named_path").alias("output_path"), F.col("batch_id").alias("own"))
    own = committed.join(named, ["checkpoint", "output_path"]).where("own <= batch_id").groupBy("checkpoint", "output_path").agg(F.max("own").alias("own"))
    committed = committed.join(own, ["checkpoint", "output_path"], "left").withColumn("batch_id", F.coalesce("own", "batch_id")).checkpoint()
    found = folder_files(spark, folder)
    files = spark.createDataFrame([(uri,) for uri in fs.input_files(found)], "uri string").select(plain(F.col("uri")).alias("path"))
    filled = listed(found).where("size > 0").select("path")
    pieces = naming_pieces(ln.lineage(committed, inputs), inputs, files).join(filled, "path").checkpoint()
    several = pieces.groupBy("final_path").agg((F.count("*") > 1).alias("several"))
    used = pieces.join(several, "final_path").select(
        F.when(F.col("several"), "join").when(F.col("path") == F.col("final_path"), "keep").otherwise("name").alias("kind"),
        F.col("path").alias("src"),
        F.when(
            F.col("several"),
            F.concat(F.lit(f"{staging}/parts/final="), F.xxhash64("final_path"), F.lit("/part="), "part", F.lit("/lines.txt")),
        ).otherwise(F.col("final_path")).alias("dst"),
        "final_path",
    )
    batches = committed.select("checkpoint", "batch_id").distinct()
    finals = named_files(inputs).join(batches, ["checkpoint", "batch_id"]).select(F.col("named_path").alias("path"))
    known = committed.select(F.col("output_path").alias("path")).union(finals).distinct().join(files, "path")
    rest = known.join(pieces.select("path"), "path", "left_anti").select(
        F.lit("aside").alias("kind"),
        F.col("path").alias("src"),
        F.concat(F.lit(f"{staging}/replaced/"), P.basename(F.col("path"))).alias("dst"),
        F.lit(None).cast("string").alias("final_path"),
    )
    return used.unionByName(rest)


def move_once(spark: SparkSession, src: str, dst: str) -> None:
    if not fs.exists(spark, dst):
        fs.move(spark, src, dst)


def join_parts(spark: SparkSession, staging: str, finals: DataFrame) -> None:
    """Write each final file that has several parts, and give it its name once it is whole."""
    stage = f"{staging}/joined-{uuid.uuid4().hex[:8]}"
    parts = spark.read.schema("value string, final string, part int").option("lineSep", "\n").text(f"{staging}/parts")
    parts.select("final", "part", F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("pos"), "value").repartition(
        "final"
    ).sortWithinPartitions("final", "part", "start", "pos").select("final", "value").write.partitionBy("final").text(stage)
    written = {re.search("/final=([^/]+)/", f)[1]: f for f in fs.list_files(spark, stage)}
    for r in finals.select("final_path", F.xxhash64("final_path").cast("string").alias("final")).toLocalIterator():
        move_once(spark, written[r.final], r.final_path)


def write_records(spark: SparkSession, folder: str, staging: str, finals: DataFrame) -> None:
    """Commit records that list the final files, as one compact log file of the last committed
    batch: a stream that goes on from here counts its batches from there."""
    last = read_stream_log(spark, folder, ln.SINK_LOG).agg(F.max(ln.log_batch_id(F.col("file_name")))).first()[0]
    entry = F.struct(
        F.col("uri").alias("path"), "size", F.lit(False).alias("isDir"), F.unix_millis("modified_at").alias("modificationTime"),
        F.lit(1).alias("blockReplication"), F.lit(128 << 20).alias("blockSize"), F.lit("add").alias("action"),
    )
    entries = listed(folder_files(spark, folder)).join(finals.select(F.col("final_path").alias("path")), "path").select(F.to_json(entry).alias("value"))
    lines = spark.createDataFrame([("v1",)], "value string").union(entries)
    stage = f"{staging}/records-{uuid.uuid4().hex[:8]}"
    # one small file, the line with its version first
    lines.repartition(1).sortWithinPartitions(F.col("value") != "v1", "value").write.text(stage)
    (written,) = fs.list_files(spark, stage)
    move_once(spark, written, f"{staging}/records/{last}.compact")


def finish_names(spark: SparkSession, folder: str, staging: str) -> None:
    """Give the committed output of a stopped stream its final names.

    ``folder`` is a route folder that holds the stream's checkpoint as well; ``staging`` is a folder
    outside of it on the same file system, for this route folder alone. No stream may write to
    ``folder`` meanwhile. Files that no batch committed are left where they are; the new
    records don't list them. A batch without lines gets no file.
    """
    checkpoint_root(spark)
    folder, staging = (re.sub("^file:/+", "file:/", fs.qualified(spark, p)) for p in (folder, staging))
    fs.check_apart(spark, folder, staging)
    records, old = f"{folder}/{ln.SINK_LOG}", f"{staging}/replaced/{ln.SINK_LOG}"
    if not fs.exists(spark, f"{staging}/moves"):
        planned_moves(spark, folder, staging).write.json(written := f"{staging}/moves-{uuid.uuid4().hex[:8]}")
        fs.move(spark, written, f"{staging}/moves")
    moves = spark.read.schema(MOVES).json(f"{staging}/moves")
    if not fs.exists(spark, old):
        # what stands under a final name leaves before its successor comes
        for m in moves.where("kind <> 'keep'").orderBy(F.col("kind") == "name", "src").toLocalIterator():
            move_once(spark, m.src, m.dst)
        joined = moves.where("kind = 'join'").select("final_path").distinct()
        if not joined.isEmpty():
            join_parts(spark, staging, joined)
        write_records(spark, folder, staging, moves.where("final_path is not null").select("final_path").distinct())
        fs.move(spark, records, old)
    if not fs.exists(spark, records):
        fs.move(spark, f"{staging}/records", records)


def finished_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that a route folder's commit records lead to: final_path, line_no, line."""
    rows = spark.read.option("lineSep", "\n").text(folder).select(
        plain(F.col("_metadata.file_path")).alias("final_path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    numbered = ordinal(rows, ["final_path"], ["start", "pos"], [F.col("start")], name="line_no")
    return numbered.select("final_path", F.col("line_no").cast("long"), "line")
