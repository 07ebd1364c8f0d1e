"""Load the feed's tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``. Only the columns a job selects are
read (Parquet column pruning), and filters on plain columns reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "launch_requests",
    "launch_history",
    "landing_files",
    "feed_lines",
    "checkpoint_log",
    "output_listing",
    "delivered_lines",
)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).feed_lines``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return load(self.spark, self.folder, name)
        raise AttributeError(name)
