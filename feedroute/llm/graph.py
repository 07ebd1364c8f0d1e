"""Connected components of a link table, and bounded blocks in which bucket members meet."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedroute.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``(vertex, root)`` for every vertex of the links ``(a, b)``; two vertices share
    a root exactly if a chain of links joins them.

    Each pass merges every vertex into the neighbour (or itself) with the smallest
    hash and renames the links' ends, so the graph shrinks by a constant factor a
    pass even for long chains. All tables stay distributed; each pass is written to
    the shared checkpoint folder, from where a lost executor's part is read again.
    """
    checkpoint_root(links.sparkSession)
    rank = lambda name: F.struct(F.xxhash64(name).alias("rank"), F.col(name).alias("vertex"))
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    result = None
    while True:
        ends = links.union(links.select("b", "a"))
        parents = (
            ends.groupBy("a")
            .agg(F.min(rank("b")).alias("near"))
            .select(F.col("a").alias("child"), F.least(rank("a"), "near")["vertex"].alias("parent"))
            .checkpoint()
        )
        if result is None:
            result = parents.select(F.col("child").alias("vertex"), F.col("parent").alias("root"))
        else:
            result = result.join(parents, result.root == parents.child, "left").select(
                "vertex", F.coalesce("parent", "root").alias("root")
            )
        for end in ("a", "b"):
            links = links.join(parents, links[end] == parents.child).drop(end, "child").withColumnRenamed("parent", end)
        links = links.select("a", "b").where("a <> b").distinct().checkpoint()
        if links.isEmpty():
            return result


def meeting_blocks(members: DataFrame, size: int, merge_equal: bool = False) -> DataFrame:
    """Blocks ``(bucket, i, j, part, id)`` of about ``size`` rows at most in which any
    two members ``(bucket, id)`` of a bucket meet.

    A bucket of up to ``size`` members is one block. A larger one is dealt into parts
    by the id's hash, and every two parts meet in a block of their own, so no task ever
    holds a whole hot bucket. Lone members are left out. ``merge_equal`` keeps one of
    several buckets that hold the same members.
    """
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("n"),
        *(F.sum(F.xxhash64("id", F.lit(seed)).cast("decimal(20,0)")).alias(f"s{seed}") for seed in range(2 * merge_equal)),
    ).where("n > 1")
    if merge_equal:
        sizes = sizes.groupBy("n", "s0", "s1").agg(F.min("bucket").alias("bucket"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("n") * 2 / size)).cast("int")
    parts = F.when(F.col("n") <= size, 1).otherwise(parts)
    return (
        members.join(sizes.select("bucket", parts.alias("parts")), "bucket")
        .withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "id")
    )


# Blocks of up to so many rows may be worked on together.
SMALL = 8


def map_blocks(
    rows: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
    small: Callable[[pd.DataFrame], pd.DataFrame] | None = None, **added: Column,
) -> DataFrame:
    """``work`` on the rows of each block ``(bucket, i, j)``, results as ``schema``.

    ``small``, if given, takes many blocks of up to SMALL rows at once, one after the other.

    ``added`` columns are computed after the rows have been shuffled to their blocks.
    """
    keys = ["bucket", "i", "j"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            at = batch[keys].to_numpy()
            cuts = [0, *(np.flatnonzero((at[1:] != at[:-1]).any(axis=1)) + 1), len(batch)]
            if held and (held[-1][keys].iloc[-1].to_numpy() != at[0]).any():
                yield work(pd.concat(held, ignore_index=True))
                held = []
            made, few = [], []
            for start, end in zip(cuts[:-1], cuts[1:]):
                if small and not held and end < len(batch) and end - start <= SMALL:
                    few.append(np.arange(start, end))
                elif end < len(batch):
                    held.append(batch.iloc[start:end])
                    made.append(work(pd.concat(held, ignore_index=True) if len(held) > 1 else held[0].reset_index(drop=True)))
                    held = []
                else:
                    held.append(batch.iloc[start:end])
            if few:
                made.append(small(batch.iloc[np.concatenate(few)]))
            if made:
                yield pd.concat(made, ignore_index=True)
        if held:
            yield work(pd.concat(held, ignore_index=True))

    return rows.repartition(*keys).sortWithinPartitions(*keys).withColumns(added).mapInPandas(run, schema)


def spanning_links(ids: np.ndarray, linked: Callable[[int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same rows as all links do, at most one a row.

    ``linked(k)`` gives the positions linked with row ``k``.
    """
    group = np.arange(len(ids))
    for k in range(len(ids)):
        met = np.unique(group[np.append(linked(k), k)])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    moved = np.flatnonzero(group != np.arange(len(ids)))
    return ids[moved], ids[group[moved]]
