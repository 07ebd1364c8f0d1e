"""Output files named after their input: targets, clashes and per-file line order.

A routed row of input ``<gateway>/in/<day>/<name>`` goes to
``<gateway>/out/<route>/<name2>``, where ``name2`` is the input name with every
literal ``mobile`` replaced by the route. Two inputs that map to one target
(a name redelivered in another day folder, or ``mobile7.tsv`` beside
``usage7.tsv``) would overwrite each other, so neither is written and both
are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedroute import FIELDS
from feedroute.functions import paths as P
from feedroute.operators.joins import join_bounded
from feedroute.operators.ordinal import line_block
from feedroute.session import checkpoint_root


def routed_file_names(routed: DataFrame, landing: DataFrame, token: str = "mobile") -> DataFrame:
    """Each input file and route with rows, and its destination: source_path, route, target_path."""
    pairs = routed.select("file_id", "route").distinct()
    return pairs.join(landing.select("file_id", F.col("path").alias("source_path")), "file_id").select(
        "source_path", "route", P.route_target(F.col("source_path"), F.col("route"), token).alias("target_path")
    )


def name_clashes(targets: DataFrame) -> DataFrame:
    """Inputs whose target is shared with another input: target_path, source_path, route, n_inputs."""
    shared = (
        targets.groupBy("target_path")
        .agg(F.count_distinct("source_path").alias("n_inputs"))
        .where(F.col("n_inputs") > 1)
    )
    return targets.join(shared, "target_path").select("target_path", "source_path", "route", "n_inputs")


def named_output_rows(routed: DataFrame, landing: DataFrame, token: str = "mobile") -> DataFrame:
    """Rows of every named output file, numbered from 1 in the input's line order.

    Clashing inputs are left out. Columns: target_path, line_no, six fields.

    Two passes over the routed rows: one aggregation counts rows per file, route
    and block of 65536 line numbers (giving both the targets and, by a running
    sum over that small table, each block's first line number in its target);
    the second numbers rows inside their block only, so a huge input file is
    numbered by many tasks.
    """
    blk = line_block("line_no")
    blocks = routed.groupBy("file_id", "route", blk.alias("blk")).agg(F.count(F.lit(1)).alias("n"))
    checkpoint_root(blocks.sparkSession)
    blocks = blocks.checkpoint()
    targets = routed_file_names(blocks, landing, token)
    clean = targets.join(name_clashes(targets).select("target_path"), "target_path", "left_anti")
    keyed = clean.join(landing.select("file_id", F.col("path").alias("source_path")), "source_path").select(
        "file_id", "route", "target_path"
    )
    running = Window.partitionBy("target_path").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.join(keyed, ["file_id", "route"]).select(
        "file_id", "route", "blk", "target_path", F.coalesce(F.sum("n").over(running), F.lit(0)).alias("offset")
    )
    rows = join_bounded(routed.withColumn("blk", blk), offsets, ["file_id", "route", "blk"])
    inner = Window.partitionBy("file_id", "route", "blk").orderBy("line_no")
    return rows.select(
        "target_path", (F.col("offset") + F.row_number().over(inner)).cast("bigint").alias("line_no"), *FIELDS
    )
