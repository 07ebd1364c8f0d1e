"""Row positions inside large groups without funnelling a group into one task.

``row_number()`` over ``Window.partitionBy(group)`` sends every row of a group to a
single task; a long-tailed file (or a hot checkpoint log) then becomes one giant
task. Here the order is cut into blocks: rows are counted per (group, block),
block offsets are a running sum over that small count table, and positions are
numbered only inside a (group, block), so no task ever holds more than one
block of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16


def ordinal(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    block: Sequence[Column],
    name: str = "ordinal",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group, by ``order``.

    ``block`` must be a coarsening of ``order``: rows of a smaller block sort
    before rows of a larger one (e.g. ``floor(line_no / 65536)`` for ``line_no``).
    Ties in ``order`` are broken arbitrarily, as with ``row_number``.
    """
    group = list(group)
    block_cols = [c.alias(f"__block{i}") for i, c in enumerate(block)]
    block_names = [f"__block{i}" for i in range(len(block_cols))]
    with_block = df.select("*", *block_cols)
    counts = with_block.groupBy(*group, *block_names).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(*group).orderBy(*block_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, *block_names, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    inner = Window.partitionBy(*group, *block_names).orderBy(*order)
    return (
        with_block.join(offsets, on=[*group, *block_names], how="inner")
        .withColumn(name, F.col("__offset") + F.row_number().over(inner))
        .drop("__offset", *block_names)
    )


def line_block(col: str | Column, rows: int = BLOCK_ROWS) -> Column:
    """The block of an integer position column (``floor(pos / rows)``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(rows))
