"""Near-duplicate embeddings: random-hyperplane hashing, exact cosine, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.llm.graph import components, map_blocks, meeting_blocks, spanning_links
from feedroute.session import checkpoint_root

THRESHOLD = 0.98
# Two vectors at a cosine of 0.98 agree in all 16 signs of one of 24 tables with
# probability 0.99997.
TABLES, BITS = 24, 16
BLOCK = 2000


def hash_tables(vectors: np.ndarray, label: np.ndarray) -> np.ndarray:
    """One row of TABLES bucket keys per vector: signs against seeded random hyperplanes."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], TABLES * BITS))
    signs = (vectors @ planes > 0).reshape(len(vectors), TABLES, BITS)
    code = signs @ (1 << np.arange(BITS, dtype=np.int64))
    return ((label[:, None].astype(np.int64) << 24) + (np.arange(TABLES) << 16) + code) * 1_000_003 + vectors.shape[1]


def compare(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """For each vector of a block, the number of vectors linked with it that met it in no
    earlier table, and one link towards its component."""
    unit = np.stack(block["embedding"].to_list()).astype(np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    keys, copies, part = np.stack(block["keys"].to_list()), block["copies"].to_numpy(), block["part"].to_numpy()
    across = block["i"].iloc[0] != block["j"].iloc[0]
    table = int(np.flatnonzero(keys[0] == block["bucket"].iloc[0])[0])
    found, counts = [], np.zeros(len(block), np.int64)
    for k in range(len(block)):
        near = np.flatnonzero(unit @ unit[k] >= threshold)
        near = near[(near != k) & ((part[near] != part[k]) if across else True)]
        found.append(near)
        new = near[~(keys[near, :table] == keys[k, :table]).any(axis=1)]
        counts[k] = copies[new].sum()
    ids = block["id"].to_numpy()
    a, b = spanning_links(ids, found.__getitem__)
    towards = pd.Series(b, index=a)
    return pd.DataFrame({"a": ids, "b": towards.reindex(ids).fillna(pd.Series(ids, index=ids)).astype("int64").to_numpy(), "n": counts})


def near_vector_groups(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``
    (``vec_id``, ``embedding``, ``label``).

    Vectors of one label link at a cosine of ``threshold`` or more. A vector that is null,
    empty, all zeros or holds a null, NaN or infinite component links with nothing, nor
    does one with a null label or id, or one of another length. Rows with equal vectors are compared once and
    all counted. Rows that repeat an id count as vectors of their own; their components
    are joined only by their links. Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    usable = F.expr(
        "vec_id is not null and label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) "
        "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = rows.withColumn("id", F.when(usable, F.xxhash64("label", "embedding")))
    groups = rows.where("id is not null").groupBy("id").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding"),
    )

    def add_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["embedding"].map(len)):
                made = np.stack(same["embedding"].to_list())
                made = made / np.abs(made).max(axis=1, keepdims=True)
                yield same.assign(keys=list(hash_tables(made, same["label"].to_numpy())))

    schema = "id long, copies long, first long, label long, embedding array<double>"
    hashed = groups.select("id", "copies", "first", "label", "embedding").mapInPandas(add_keys, schema + ", keys array<long>").checkpoint()
    blocks = meeting_blocks(hashed.select(F.explode("keys").alias("bucket"), "id"), BLOCK)
    met = blocks.join(hashed.select("id", "copies", "embedding", "keys"), "id")
    links = map_blocks(met, lambda block: compare(block, threshold), "a long, b long, n long")
    links = links.groupBy("a", "b").agg(F.sum("n").alias("n")).checkpoint()
    roots = components(links).withColumnRenamed("vertex", "id")
    counted = hashed.select("id", "copies", "first").join(
        links.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "id"), "id", "left"
    ).join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = counted.groupBy("root").agg(F.min("first").alias("component_id"))
    known = counted.join(smallest, "root").select(
        "id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.select("vec_id", "id").join(known, "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )
