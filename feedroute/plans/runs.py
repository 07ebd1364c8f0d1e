"""Jobs over an earlier streaming run: its logs, output folders and delivered lines."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute.operators import delivery as dv
from feedroute.operators import files as fo
from feedroute.operators import lineage as ln
from feedroute.plans.feed import routed_feed
from feedroute.session import checkpoint_root, work_dir
from feedroute.sources.tables import Tables


class Run:
    """The lineage tables of one earlier run, shared by the reports.

    They have one row per log line, file or batch and feed most reports, so each is
    computed once, when first asked for, and read again from the checkpoint folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.t = Tables(spark, folder)
        self.spark, self.folder = spark, folder
        self.log = self.t.checkpoint_log
        self.checkpoints = self.log.select("checkpoint").distinct()
        checkpoint_root(spark)

    @cached_property
    def entries(self) -> DataFrame:
        return ln.manifest_entries(self.log).checkpoint()

    @cached_property
    def inputs(self) -> DataFrame:
        return ln.logged_inputs(self.entries, self.t.landing_files).checkpoint()

    @cached_property
    def committed(self) -> DataFrame:
        return ln.committed_outputs(self.entries).checkpoint()

    def lineage(self) -> DataFrame:
        return ln.lineage(self.committed, self.inputs)

    def pairs(self) -> DataFrame:
        return ln.lineage_join(self.committed, self.inputs)

    def uncommitted(self) -> DataFrame:
        return ln.uncommitted_batches(self.log, self.inputs)

    def unread(self) -> DataFrame:
        return ln.unread_input_files(self.t.landing_files, self.inputs)

    def committed_rows(self) -> DataFrame:
        return dv.committed_output_rows(self.committed, self.t.delivered_lines)

    def orphans(self) -> DataFrame:
        return dv.orphan_output_files(self.checkpoints, self.committed, self.t.output_listing, self.t.delivered_lines)

    def batches(self) -> DataFrame:
        return dv.reconciled_batches(self.log, self.inputs)

    def reconcile(self) -> DataFrame:
        return dv.reconcile(self.batches(), self.committed, routed_feed(self.spark, self.folder), self.t.delivered_lines)


def manifest_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    e = ln.manifest_entries(Tables(spark, folder).checkpoint_log)
    return e.select("checkpoint", "log", "file_name", "batch_id", "entry_no", "path")


def first_entry_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return ln.first_entries(ln.manifest_entries(Tables(spark, folder).checkpoint_log))


def match_logged_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder).inputs.select("checkpoint", "batch_id", "logged_path", "file_id")


LINEAGE_SCHEMA = "route string, batch_id long, file_id long, output_path string, checkpoint string"


def store_lineage(spark: SparkSession, folder: str, table: str) -> None:
    """Store the run's lineage as Parquet with one partition per checkpoint.

    A checkpoint's logs only grow and tell its whole history, so its partition is replaced and
    those of other checkpoints stay: storing a run again adds no duplicates.
    """
    rows = Run(spark, folder).lineage().repartition("checkpoint")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("checkpoint").parquet(table)


def stored_lineage(spark: SparkSession, table: str) -> DataFrame:
    rows = spark.read.schema(LINEAGE_SCHEMA).parquet(table)
    return rows.select("checkpoint", "route", "batch_id", "file_id", "output_path")


def lineage_from_checkpoint_logs(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The run's lineage, stored in ``table`` (default: a new one) and read from there."""
    table = table or work_dir(spark, "lineage")
    store_lineage(spark, folder, table)
    return stored_lineage(spark, table)


def lineage_join(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder).pairs().drop("output_path")


def latest_output_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return ln.latest_outputs(Run(spark, folder).pairs())


def pending_outputs(spark: SparkSession, folder: str) -> DataFrame:
    r = Run(spark, folder)
    return ln.pending_outputs(r.pairs(), r.t.output_listing)


def uncommitted_batches(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder).uncommitted()


def route_progress_per_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    r = Run(spark, folder)
    return ln.route_progress(r.log, r.inputs, r.committed)


def unread_input_files(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder).unread()


def committed_output_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder).committed_rows()


def orphan_output_files(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder).orphans()


def missing_committed_files(spark: SparkSession, folder: str) -> DataFrame:
    r = Run(spark, folder)
    return dv.missing_committed_files(r.committed, r.inputs, r.t.output_listing)


def raw_directory_double_count(spark: SparkSession, folder: str) -> DataFrame:
    r = Run(spark, folder)
    return dv.raw_directory_double_count(r.checkpoints, r.committed_rows(), r.orphans(), r.t.delivered_lines)


def reconcile_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return Run(spark, folder).reconcile()


def batch_delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    r = Run(spark, folder)
    return dv.batch_delivery_counts(r.batches(), r.committed, routed_feed(spark, folder), r.t.delivered_lines)


def complete_output_naming(spark: SparkSession, folder: str) -> DataFrame:
    r = Run(spark, folder)
    return dv.complete_output_naming(r.lineage(), r.inputs, r.t.output_listing, r.t.delivered_lines)


def output_format_violations(spark: SparkSession, folder: str) -> DataFrame:
    return dv.output_format_violations(Tables(spark, folder).delivered_lines)


def pending_delivery_rows(spark: SparkSession, folder: str) -> DataFrame:
    r = Run(spark, folder)
    return dv.pending_delivery_rows(r.uncommitted(), r.unread(), routed_feed(spark, folder))


def landing_to_commit_latency(spark: SparkSession, folder: str) -> DataFrame:
    r = Run(spark, folder)
    return dv.landing_to_commit_latency(r.committed, r.inputs, r.t.landing_files)


def gateway_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per gateway: intake, routing and the earlier run's delivery state."""
    r = Run(spark, folder)
    landing = r.t.landing_files
    files = fo.with_file_keys(landing)
    intake = files.groupBy("gateway").agg(F.count(F.lit(1)).alias("n_landed"), F.count_if("is_read").alias("n_read"))
    counts = fo.route_counts_per_file(landing, r.t.feed_lines).join(files.select("file_id", "gateway"), "file_id")
    routing = counts.groupBy("gateway").agg(
        *[F.sum(c).alias(c) for c in ("n_records", "n_usage", "n_topup", "n_malformed")]
    )

    def per_gateway(df: DataFrame, name: str, col: str | None = None) -> DataFrame:
        g = df.withColumn("gateway", ln.gateway_of_checkpoint(F.col("checkpoint")))
        agg = F.sum(col) if col else F.count(F.lit(1))
        return g.groupBy("gateway").agg(agg.alias(name))

    orphans = r.orphans().withColumn("checkpoint", F.regexp_replace("path", "/[^/]*$", ""))
    parts = [
        per_gateway(r.unread(), "n_unread"),
        per_gateway(r.uncommitted(), "n_uncommitted"),
        per_gateway(ln.pending_outputs(r.pairs(), r.t.output_listing), "n_pending"),
        per_gateway(orphans, "n_orphans"),
        per_gateway(r.reconcile(), "n_problems", "n"),
    ]
    out = intake.join(routing, "gateway", "left")
    for p in parts:
        out = out.join(p, "gateway", "left")
    cols = ["n_records", "n_usage", "n_topup", "n_malformed", "n_unread", "n_uncommitted", "n_pending", "n_orphans", "n_problems"]
    return out.select(
        "gateway", "n_landed", "n_read", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )
