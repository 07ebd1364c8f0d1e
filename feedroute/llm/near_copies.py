"""Near copies among documents: consistent weighted sampling over TF-IDF word shingles.

The similarity of two texts is the weighted Jaccard similarity of their shingles of five
words, sum of min / sum of max of ``tf * idf``. Only shingles that over a quarter of all
texts hold weigh less than others: a large group of near copies would else make its own
common words light and fall apart. Improved consistent weighted sampling
draws values of which two texts share one with exactly that probability; texts that share
a whole band of them are compared exactly, and components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.llm.graph import components, map_blocks, meeting_blocks, spanning_links
from feedroute.llm.tables import word_hashes
from feedroute.session import checkpoint_root

SHINGLE = 5
THRESHOLD = 0.8
# A pair at the threshold shares one of 10 bands of 3 samples with probability 0.999.
BANDS, ROWS = 10, 3
# Document frequencies are counted in this many hashed cells, whatever the corpus size.
CELLS = 1 << 18
# Share of all texts from which on a shingle's weight falls.
COMMON = 0.25
DRAWS = 1 << 16
# Texts compared in one task at a time; larger buckets are split.
BLOCK = 1000
SLICE_WORDS = 150_000


def shingles(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of texts laid end to end as word hashes: text number, place and hash of each run of
    five words within a text."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    n = max(0, len(words) - SHINGLE + 1)
    words = words.view(np.uint64)
    h = words[:n].copy()
    for k in range(1, SHINGLE if n else 0):
        h *= np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
        h += words[k : n + k]
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    whole = np.flatnonzero(text[:n] == text[len(text) - n :])
    return text[whole], whole, h[whole]


def shingle_weights(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct shingle, ordered by text. Texts of fewer
    than five words have none."""
    text, _, h = shingles(words, lengths)
    order = np.argsort((text.astype(np.uint64) << np.uint64(44)) | (h >> np.uint64(20)))
    h, text = h[order], text[order]
    first = np.flatnonzero(np.r_[True, (h[1:] != h[:-1]) | (text[1:] != text[:-1])][: len(h)])
    return text[first], h[first], np.diff(np.r_[first, len(h)])


def slices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes and lengths of runs of rows with a bounded word count."""
    column = batch.column("words")
    lengths = np.diff(column.offsets.to_numpy())
    words, at = column.flatten().to_numpy(), np.r_[0, np.cumsum(lengths)]
    row = 0
    while row < len(lengths):
        end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_WORDS, "right")) - 1)
        yield row, words[at[row] : at[end]], lengths[row:end]
        row = end


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """``1 + ln(texts / texts with the shingle)`` by hashed shingle cell, the share of
    texts taken as ``COMMON`` at least.

    Every text counts. Rare shingles share cells, which hold a small share of the texts
    on average whatever their number, so the weights behave alike at every size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, total = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            for _, words, lengths in slices(batch):
                _, h, _ = shingle_weights(words, lengths)
                cells += np.bincount((h & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
                total += len(lengths)
        parts = cells.reshape(256, -1)
        yield pa.RecordBatch.from_pydict({"part": np.arange(256), "cells": list(parts), "texts": np.full(256, total)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells, texts in zip(*(batch.column(k) for k in range(3))):
                sums[part.as_py()] = sums.get(part.as_py(), 0) + np.append(cells.values.to_numpy(), texts.as_py())
        if sums:
            yield pa.RecordBatch.from_pydict({"part": list(sums), "cells": [x[:-1] for x in sums.values()], "texts": [x[-1] for x in sums.values()]})

    schema = "part long, cells array<long>, texts long"
    rows = texts.select("words").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toPandas()
    if rows.empty:
        return np.ones(CELLS, np.float32)
    counts = np.concatenate(list(rows.sort_values("part")["cells"]))
    share = np.clip(counts / max(rows["texts"].iloc[0], 1), COMMON, 1)
    return (1 - np.log(share)).astype(np.float32)


def draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of the sampling's random values: r and ln c of Gamma(2, 1), and beta uniform."""
    rng = np.random.default_rng(20)
    r = rng.gamma(2, 1, DRAWS).astype(np.float32)
    return r, np.log(rng.gamma(2, 1, DRAWS)).astype(np.float32), rng.random(DRAWS, np.float32)


def samples(text: np.ndarray, h: np.ndarray, weights: np.ndarray, tables: tuple) -> np.ndarray:
    """One row per text (all have shingles) of BANDS * ROWS consistent weighted samples.

    A sample is the smallest ``ln a``; it names its shingle and quantised weight, as both
    determine it.
    """
    r_of, c_of, beta_of = tables
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    log_w = np.log(weights)
    out = np.empty((len(starts), BANDS * ROWS), np.float32)
    mask = np.uint64(DRAWS - 1)
    for k in range(BANDS * ROWS):
        x = h * np.uint64(0xD6E8FEB86659FD93 + 2 * k * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)
        x ^= x >> np.uint64(32)
        r, beta = r_of[(x & mask).view(np.int64)], beta_of[((x >> np.uint64(16)) & mask).view(np.int64)]
        t = np.floor(log_w / r + beta)
        out[:, k] = np.minimum.reduceat(c_of[(x >> np.uint64(48)).view(np.int64)] - r * (t - beta + 1), starts)
    return out


def signed_texts(texts: DataFrame, idf) -> DataFrame:
    """The rows ``(doc_id, vertex, words)`` with their band keys in place of the words;
    texts of fewer than five words have no bands. ``idf`` is a broadcast table."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = draws()
        for batch in batches:
            for row, words, lengths in slices(batch):
                text, h, tf = shingle_weights(words, lengths)
                keys = np.empty((0, BANDS), np.uint64)
                if len(h):
                    weights = tf * idf.value[(h & np.uint64(CELLS - 1)).view(np.int64)]
                    bits = samples(text, h, weights, tables).view(np.uint32).astype(np.uint64).reshape(-1, BANDS, ROWS)
                    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(bits), 1))
                    for k in range(ROWS):
                        keys = (keys ^ bits[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                        keys ^= keys >> np.uint64(31)
                ends = np.cumsum(np.where(lengths >= SHINGLE, BANDS, 0))
                bands = pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), keys.ravel().view(np.int64))
                own = batch.slice(row, len(lengths))
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("vertex"), bands], ["doc_id", "vertex", "bands"])

    return texts.select("doc_id", "vertex", "words").mapInArrow(sign, "doc_id long, vertex long, bands array<long>")


def compare(block: pd.DataFrame, idf: np.ndarray, threshold: float) -> pd.DataFrame:
    """Links that join the block's texts of at least the given weighted Jaccard similarity."""
    words = list(block["words"])
    text, h, tf = shingle_weights(np.concatenate(words), np.array([len(x) for x in words]))
    # the k-th occurrence of a shingle is an element of its own, so each element has one weight
    text, h, tf = np.repeat(text, tf), np.repeat(h, tf), np.arange(tf.sum()) - np.repeat(np.cumsum(tf) - tf, tf)
    weight = idf[(h & np.uint64(CELLS - 1)).view(np.int64)].astype(np.float64)
    total = np.bincount(text, weight, len(words))
    _, element = np.unique(h + tf.astype(np.uint64) * np.uint64(0x94D049BB133111EB), return_inverse=True)
    order = np.argsort(element, kind="stable")
    held_by, at = text[order], np.r_[0, np.cumsum(np.bincount(element))]
    first = np.r_[0, np.cumsum(np.bincount(text, minlength=len(words)))]

    def linked(k: int) -> np.ndarray:
        own = slice(first[k], first[k + 1])
        starts, counts = at[element[own]], np.diff(at)[element[own]]
        places = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        common = np.bincount(held_by[places], np.repeat(weight[own], counts), len(words))
        return np.flatnonzero(common >= threshold * (total[k] + total - common) - 1e-9)

    a, b = spanning_links(block["id"].to_numpy(), linked)
    return pd.DataFrame({"a": a, "b": b})


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, group_id, kept)``, one row per row of ``docs``.

    ``group_id`` is the smallest id reachable over texts of at least ``threshold``
    similarity, ``kept`` marks the document with that id. Texts with the same words are
    copies; a text of one to four words matches only its copies. A text without words
    (null, empty or only punctuation) is a group of its own, and so is a row without an
    id, whose ``group_id`` is null. Rows that repeat an id are one document with all their
    texts. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("words", word_hashes(F.col("text")))
    vertex = F.when((F.size("words") > 0) & F.col("doc_id").isNotNull(), F.xxhash64("words"))
    idf = docs.sparkSession.sparkContext.broadcast(inverse_frequencies(rows))
    signed = signed_texts(rows.withColumn("vertex", vertex), idf).checkpoint()
    known = signed.where("vertex is not null")
    # one document stands for all with its words
    copies = known.groupBy("vertex").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    buckets = copies.select(F.explode("bands").alias("bucket"), F.col("vertex").alias("id"))
    blocks = meeting_blocks(buckets, BLOCK, merge_equal=True).checkpoint()
    sought = blocks.select("id").distinct().join(copies, F.col("id") == copies.vertex).select("id", "first")
    texts = (
        rows.select(F.col("doc_id").alias("first"), "text")
        .join(sought, "first")
        .where(F.xxhash64(word_hashes(F.col("text"))) == F.col("id"))
        .select("id", "text")
    )
    links = map_blocks(
        blocks.join(texts, "id"), lambda block: compare(block, idf.value, threshold), "a long, b long", words=word_hashes(F.col("text"))
    )
    # texts under one id belong together
    ties = known.groupBy("doc_id").agg(F.min("vertex").alias("a"), F.max("vertex").alias("b")).where("a <> b")
    ties = known.join(ties.select("doc_id", "a"), "doc_id").select("a", F.col("vertex").alias("b"))
    roots = components(links.union(ties))
    vertices = copies.join(roots, "vertex", "left").withColumn("root", F.coalesce("root", "vertex"))
    smallest = vertices.groupBy("root").agg(F.min("first").alias("group_id"))
    groups = vertices.join(smallest, "root").select("vertex", "group_id")
    return (
        signed.join(groups, "vertex", "left")
        .withColumn("group_id", F.coalesce("group_id", "doc_id"))
        .select("doc_id", "group_id", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True)).alias("kept"))
    )
