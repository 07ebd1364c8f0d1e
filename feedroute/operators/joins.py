"""Joins of a row-level table with a per-file or per-batch table, and groupings of small ones.

Feed lines and delivered lines are the large tables; landing files, batches and
output files are one row per file or batch. Joining them by shuffling the
large side would move every line across the network, so the small side is
broadcast, but only after its row count has been checked against a bound:
file and batch tables grow with the data too. Beyond the bound the join is a
normal shuffle join, which adaptive execution may still split for skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.session import checkpoint_root

# Largest small side broadcast to every task (rows of a few ids and a path).
BROADCAST_ROWS = 1_000_000

# A small side whose planned size, times DECODED_SLACK for decompression, is at
# most this many bytes is broadcast without counting it first.
PLANNED_BYTES = 64 << 20
DECODED_SLACK = 10


def planned_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan: file sizes at the scans, never raised
    by filters or aggregations above them (no job runs). Joins multiply it; if it has more
    digits than Python reads, it counts as 2 ** 63."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    except ValueError:
        return 1 << 63


def in_one_task(df: DataFrame) -> DataFrame:
    """``df``, with a plan that says so if a single task reads all of it.

    Grouping such rows takes no shuffle, which is most of the time of a small micro-batch.
    Larger inputs stay as they are.
    """
    return df.coalesce(1) if df.rdd.getNumPartitions() == 1 else df


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when it has at most
    ``max_rows`` rows.

    A small side whose planned size is far below the broadcast limit is
    broadcast at once. Otherwise it is written to the shared checkpoint folder before it is
    counted, so the count and the join share one computation of it, also after the loss of
    an executor, and nothing stays cached in the session.
    """
    if planned_bytes(small) * DECODED_SLACK <= PLANNED_BYTES:
        return big.join(F.broadcast(small), on, how)
    checkpoint_root(small.sparkSession)
    small = small.checkpoint()
    if small.limit(max_rows + 1).count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
