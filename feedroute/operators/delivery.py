"""What a streaming run delivered, checked against its commit records and its input.

Inputs are tables describing the run's output folders: ``listing`` (every entry
found: path, is_dir, size_bytes, modified_at) and ``delivered`` (one row per line
of each output data file: path, line_no, line), plus the lineage tables of
``feedroute.operators.lineage``. Multisets of records are compared by counting
(+1 per expected row, -1 per delivered row, summed per record), which is one
aggregation instead of two ``exceptAll`` shuffles and keeps repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedroute import FIELDS
from feedroute.functions import paths as P
from feedroute.functions.records import field_arrays, strip_cr, write_record
from feedroute.operators.joins import join_bounded
from feedroute.operators.lineage import batch_inputs, route_of_checkpoint, sink_log_batches
from feedroute.operators.ordinal import line_block, ordinal
from feedroute.operators.parsing import parse_lines, parsed_record


def with_folder(df: DataFrame, path: str = "path") -> DataFrame:
    """Add ``checkpoint`` (the folder holding the file) and ``name`` (its file name)."""
    return df.withColumns({"checkpoint": P.parent(F.col(path)), "name": P.basename(F.col(path))})


def committed_output_rows(committed: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered lines of files the commit log of the folder holding them names."""
    keys = committed.select("checkpoint", F.col("output_path").alias("path"))
    return join_bounded(with_folder(delivered), keys, ["checkpoint", "path"]).select("checkpoint", "path", "line_no", "line")


def lines_per_file(delivered: DataFrame) -> DataFrame:
    return delivered.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))


def orphan_output_files(checkpoints: DataFrame, committed: DataFrame, listing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Part files directly inside a checkpoint folder that no commit record names.

    ``checkpoints`` has one ``checkpoint`` column. Columns: path, size_bytes, n_lines.
    """
    candidates = (
        with_folder(listing.where(~F.col("is_dir")))
        .where(F.col("name").startswith("part-"))
        .join(checkpoints, "checkpoint", "left_semi")
    )
    keys = committed.select("checkpoint", F.col("output_path").alias("path"))
    return (
        candidates.join(keys, ["checkpoint", "path"], "left_anti")
        .join(lines_per_file(delivered), "path", "left")
        .select("path", "size_bytes", F.coalesce("n_lines", F.lit(0)).alias("n_lines"))
    )


def named_files(inputs: DataFrame) -> DataFrame:
    """The final name each batch's output gets: ``checkpoint/NAME2``, NAME2 being the
    decoded input file name with every ``mobile`` replaced by the route.
    Columns: checkpoint, batch_id, file_id, named_path."""
    per_batch = batch_inputs(inputs)
    name2 = P.routed_name(F.col("source_file"), route_of_checkpoint(F.col("checkpoint")))
    return per_batch.select("checkpoint", "batch_id", "file_id", F.concat_ws("/", "checkpoint", name2).alias("named_path"))


def missing_committed_files(committed: DataFrame, inputs: DataFrame, listing: DataFrame) -> DataFrame:
    """Committed outputs absent from the folders: ``renamed`` when the batch's first
    output and its named file exists, else ``lost``."""
    present = listing.select(F.col("path").alias("output_path"))
    first = committed.groupBy("checkpoint", "batch_id").agg(F.min("output_path").alias("first_path"))
    named = named_files(inputs).join(
        listing.select(F.col("path").alias("named_path")), "named_path", "left_semi"
    ).select("checkpoint", "batch_id", F.lit(True).alias("named_exists"))
    missing = committed.join(present, "output_path", "left_anti")
    status = F.when(
        (F.col("output_path") == F.col("first_path")) & F.coalesce(F.col("named_exists"), F.lit(False)), F.lit("renamed")
    ).otherwise(F.lit("lost"))
    return (
        missing.join(first, ["checkpoint", "batch_id"], "left")
        .join(named, ["checkpoint", "batch_id"], "left")
        .select("checkpoint", "batch_id", "output_path", status.alias("status"))
    )


def raw_directory_double_count(
    checkpoints: DataFrame, committed_rows: DataFrame, orphans: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Per checkpoint folder: rows a plain directory read sees, split into committed,
    orphaned and renamed (named) files. n_raw = n_committed + n_orphan + n_named."""
    visible = with_folder(delivered).where(~F.col("name").startswith(".") & ~F.col("name").startswith("_"))
    raw = visible.groupBy("checkpoint").agg(
        F.count(F.lit(1)).alias("n_raw"), F.count_if(~F.col("name").startswith("part-")).alias("n_named")
    )
    comm = committed_rows.groupBy("checkpoint").agg(F.count(F.lit(1)).alias("n_committed"))
    orph = with_folder(orphans).groupBy("checkpoint").agg(F.sum("n_lines").alias("n_orphan"))
    out = checkpoints.join(raw, "checkpoint", "left").join(comm, "checkpoint", "left").join(orph, "checkpoint", "left")
    return out.select(
        "checkpoint",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_raw", "n_committed", "n_orphan", "n_named")],
    )


def reconciled_batches(log: DataFrame, inputs: DataFrame) -> DataFrame:
    """Batches with a sink log file, their input file and their named file, and whether
    the batch is the highest of its checkpoint mapping to that name.
    Columns: checkpoint, batch_id, route, file_id, named_path, owns_name."""
    named = named_files(inputs)
    batches = sink_log_batches(log).join(named, ["checkpoint", "batch_id"], "left")
    top = batches.where(F.col("named_path").isNotNull()).groupBy("checkpoint", "named_path").agg(
        F.max("batch_id").alias("top_batch")
    )
    return batches.join(top, ["checkpoint", "named_path"], "left").select(
        "checkpoint",
        "batch_id",
        route_of_checkpoint(F.col("checkpoint")).alias("route"),
        "file_id",
        "named_path",
        (F.col("batch_id") == F.col("top_batch")).alias("owns_name"),
    )


def _expected_and_delivered(batches: DataFrame, committed: DataFrame, routed: DataFrame, delivered: DataFrame):
    keys = batches.where(F.col("file_id").isNotNull()).select("file_id", "route", "checkpoint", "batch_id")
    expected = join_bounded(routed.select("file_id", "route", *FIELDS), keys, ["file_id", "route"]).select(
        "checkpoint", "batch_id", *FIELDS
    )
    outputs = committed.select("checkpoint", "batch_id", F.col("output_path").alias("path"))
    named = batches.where("owns_name").select("checkpoint", "batch_id", F.col("named_path").alias("path"))
    sources = outputs.unionByName(named).distinct()
    got = join_bounded(parse_lines(delivered.select("path", "line"), keep=["path"]), sources, "path").select(
        "checkpoint", "batch_id", *FIELDS
    )
    return expected, got


def signed_counts(expected: DataFrame, got: DataFrame, by: list[str]) -> DataFrame:
    """How many more of each record are expected than there are: ``by``, six fields, d (not 0)."""
    return (
        expected.select(*by, *FIELDS, F.lit(1).alias("d"))
        .unionByName(got.select(*by, *FIELDS, F.lit(-1).alias("d")))
        .groupBy(*by, *FIELDS)
        .agg(F.sum("d").alias("d"))
        .where(F.col("d") != 0)
    )


def reconcile(batches: DataFrame, committed: DataFrame, routed: DataFrame, delivered: DataFrame) -> DataFrame:
    """Records missing from or surplus in each batch's delivery, as multisets.

    Columns: checkpoint, batch_id, six fields, problem (missing/surplus), n.
    """
    expected, got = _expected_and_delivered(batches, committed, routed, delivered)
    return signed_counts(expected, got, ["checkpoint", "batch_id"]).select(
        "checkpoint",
        "batch_id",
        *FIELDS,
        F.when(F.col("d") > 0, F.lit("missing")).otherwise(F.lit("surplus")).alias("problem"),
        F.abs("d").cast("bigint").alias("n"),
    )


def batch_delivery_counts(batches: DataFrame, committed: DataFrame, routed: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per batch with a sink log file: its input, expected and delivered row counts, status."""
    expected, got = _expected_and_delivered(batches, committed, routed, delivered)
    e = expected.groupBy("checkpoint", "batch_id").agg(F.count(F.lit(1)).alias("expected"))
    g = got.groupBy("checkpoint", "batch_id").agg(F.count(F.lit(1)).alias("delivered"))
    out = batches.select("checkpoint", "batch_id", "file_id").join(e, ["checkpoint", "batch_id"], "left").join(
        g, ["checkpoint", "batch_id"], "left"
    )
    exp, dlv = F.coalesce("expected", F.lit(0)), F.coalesce("delivered", F.lit(0))
    status = F.when(exp == dlv, F.lit("balanced")).when(dlv < exp, F.lit("short")).otherwise(F.lit("over"))
    return out.select("checkpoint", "batch_id", "file_id", exp.alias("expected"), dlv.alias("delivered"), status.alias("status"))


def naming_pieces(lineage_rows: DataFrame, inputs: DataFrame, listing: DataFrame) -> DataFrame:
    """The files that make up each finished named file, in order: checkpoint, final_path, part, path.

    For the highest committed batch mapping to a name: the surviving committed outputs in
    path order, and for a vanished first output the named file that already replaced it.
    """
    named = named_files(inputs).select("checkpoint", "batch_id", "named_path")
    outs = lineage_rows.select("checkpoint", "batch_id", "output_path").join(named, ["checkpoint", "batch_id"])
    top = outs.groupBy("checkpoint", "named_path").agg(F.max("batch_id").alias("batch_id"))
    outs = outs.join(top, ["checkpoint", "named_path", "batch_id"], "left_semi")
    present = listing.select(F.col("path").alias("output_path"), F.lit(True).alias("exists"))
    rank = F.row_number().over(Window.partitionBy("checkpoint", "batch_id").orderBy("output_path"))
    parts = outs.join(present, "output_path", "left").withColumn("part", rank)
    named_present = listing.select(F.col("path").alias("named_path"), F.lit(True).alias("named_exists"))
    parts = parts.join(named_present, "named_path", "left")
    src = (
        F.when(F.col("exists"), F.col("output_path"))
        .when((F.col("part") == 1) & F.coalesce(F.col("named_exists"), F.lit(False)), F.col("named_path"))
    )
    return parts.select("checkpoint", F.col("named_path").alias("final_path"), "part", src.alias("path")).where(F.col("path").isNotNull())


def complete_output_naming(lineage_rows: DataFrame, inputs: DataFrame, listing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Content of each batch's final named file once naming is finished (see
    ``naming_pieces``). Lines keep their order and are renumbered from 1.
    Columns: final_path, line_no, line.
    """
    sources = naming_pieces(lineage_rows, inputs, listing).drop("checkpoint")
    rows = join_bounded(delivered, sources, "path").select("final_path", "part", "line_no", "line")
    numbered = ordinal(
        rows,
        group=["final_path"],
        order=["part", "line_no"],
        block=[F.col("part"), line_block("line_no")],
        name="__n",
    )
    return numbered.select("final_path", F.col("__n").cast("bigint").alias("line_no"), "line")


def output_format_violations(delivered: DataFrame, routes=(("usage", "USAGE"), ("topup", "TOPUP"))) -> DataFrame:
    """Delivered lines with a problem, the first that applies: malformed (not six
    fields), wrong_route (tag does not fit the route folder), not_canonical (the
    line is not how the writer prints its parsed fields)."""
    quoted, plain = field_arrays(strip_cr(F.col("line")))
    df = delivered.select("path", "line_no", "line", quoted.alias("__q"), plain.alias("__p"))
    df = df.select("path", "line_no", "line", parsed_record(F.col("__q"), F.col("__p")))
    folder = P.basename(P.parent(F.col("path")))
    wrong = F.lit(False)
    for route, tag in routes:
        wrong = wrong | ((folder == route) & ~F.col("Type").eqNullSafe(F.lit(tag)))
    problem = (
        F.when(F.col("field_count") != 6, F.lit("malformed"))
        .when(wrong, F.lit("wrong_route"))
        .when(F.col("line") != write_record(), F.lit("not_canonical"))
    )
    return df.select("path", "line_no", problem.alias("problem")).where(F.col("problem").isNotNull())


def pending_delivery_rows(uncommitted: DataFrame, unread: DataFrame, routed: DataFrame) -> DataFrame:
    """Routed rows each route's stream still owes: rows of uncommitted batches' inputs
    and of files it never read. Columns: checkpoint, file_id, line_no, six fields."""
    owed = (
        uncommitted.where(F.col("file_id").isNotNull())
        .select("checkpoint", "file_id")
        .unionByName(unread.select("checkpoint", "file_id"))
        .distinct()
        .withColumn("route", route_of_checkpoint(F.col("checkpoint")))
    )
    return join_bounded(routed, owed, ["file_id", "route"]).select("checkpoint", "file_id", "line_no", *FIELDS)


def landing_to_commit_latency(committed: DataFrame, inputs: DataFrame, landing: DataFrame) -> DataFrame:
    """Seconds between a file landing and the commit of its batch's output."""
    commits = committed.groupBy("checkpoint", "batch_id").agg(F.max("modification_time").alias("ms"))
    per_batch = batch_inputs(inputs).where(F.col("file_id").isNotNull()).select("checkpoint", "batch_id", "file_id")
    files = landing.select("file_id", F.coalesce("landed_at", "modified_at").alias("landed"))
    committed_at = F.timestamp_millis(F.col("ms"))
    return (
        commits.join(per_batch, ["checkpoint", "batch_id"])
        .join(files, "file_id")
        .select(
            "checkpoint",
            "batch_id",
            "file_id",
            "landed",
            committed_at.alias("committed_at"),
            ((F.col("ms") * F.lit(1000) - F.unix_micros(F.col("landed"))) / F.lit(1e6)).alias("latency_seconds"),
        )
    )
