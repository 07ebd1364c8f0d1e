"""Session settings and shared work folders.

Jobs that must cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all executors.
A local default is set only when the session has none and runs on this machine
alone (as in tests); on a cluster each executor would write to a disk of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}

# Who writes a stream's logs, and the writer for local disks: the usual one starts about twenty
# processes for every log file there, most of the time of a small micro-batch.
LOG_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
LOCAL_LOG_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC timestamps, adaptive execution)."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a fresh local one if unset in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="feedroute-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of a job."""
    from feedroute import fs

    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    fs.mkdirs(spark, path)
    return path


def choose_log_writer(spark: SparkSession, checkpoint: str) -> None:
    """Before a stream starts: have its logs written in the way that suits the checkpoint's file
    system. A writer that the session names itself stays."""
    from feedroute import fs

    local, chosen = fs.qualified(spark, checkpoint).startswith("file:"), spark.conf.get(LOG_WRITER, None)
    if local and chosen is None:
        spark.conf.set(LOG_WRITER, LOCAL_LOG_WRITER)
    elif not local and chosen == LOCAL_LOG_WRITER:
        spark.conf.unset(LOG_WRITER)
