"""Exact ranked search: each query text's best documents by a BM25-like score in integers.

A document is a vector of impacts, one per term, a query a vector of weights, and the score
their inner product. Documents are ordered by the length of their vectors, the longest first,
and read in buckets. No score exceeds the product of both lengths, so a query leaves a task at
the first bucket too short for its best documents so far. Within a bucket, the query's heaviest
terms are added up first; what the other terms can add is bounded by the lengths that are
left. Documents that may still rank are scored again in full, in 64-bit integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedroute.llm.tables import stored

# Terms are runs of ASCII letters and digits and all other characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
# Distinct terms of the query texts that are looked for in one pass over the documents.
PASS_TERMS = 200_000
# Documents in a task's first bucket; each next one has twice as many, up to MOST_IN_BUCKET.
FIRST_BUCKET, MOST_IN_BUCKET = 256, 4096
# Heaviest terms of a query that are added up before its bound.
HEAVY_TERMS = 8
# Stands for a missing document id: after all others of equal score.
NO_ID = (1 << 63) - 1

Query = tuple[int, int | None, Counter]  # number, id, terms


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a whole UTF-8 text, repeats included; null has none."""
    return (text or b"").translate(TERM_BYTES).split()


def query_passes(items: DataFrame) -> Iterator[list[Query]]:
    """The queries ``(item_id, text)`` in groups with a bounded number of terms."""
    held, size = [], 0
    for number, row in enumerate(items.toLocalIterator()):
        terms = Counter(terms_of(row.text))
        if held and size + len(terms) > PASS_TERMS:
            yield held
            held, size = [], 0
        held.append((number, row.item_id, terms))
        size += len(terms)
    yield held


class Bucket:
    """Documents of similar vector length: their impacts by document and by term."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.starts, self.terms, self.impacts = starts, terms, impacts
        sizes = np.diff(starts)
        self.squares = np.add.reduceat(impacts.astype(float) ** 2, starts[:-1])
        self.longest = math.sqrt(self.squares.max())
        order = np.argsort(terms, kind="stable")
        self.rows, self.by_term = np.repeat(np.arange(len(sizes)), sizes)[order], impacts[order].astype(float)
        self.first = np.r_[0, np.cumsum(np.bincount(terms, minlength=n_terms))]

    def within_reach(self, heavy: list[tuple[int, int]], rest: float, least: int) -> np.ndarray:
        """The documents whose score may be ``least`` or more, by their impacts for the heavy
        terms ``(term, weight)`` and the length ``rest`` of the query's other weights."""
        known, left = np.zeros(len(self.squares)), self.squares.copy()
        for term, weight in heavy:
            own = slice(self.first[term], self.first[term + 1])
            rows, impacts = self.rows[own], self.by_term[own]
            known[rows] += weight * impacts
            left[rows] -= impacts * impacts
        bound = known + rest * np.sqrt(np.maximum(left, 0))
        return np.flatnonzero(bound * (1 + 1e-9) + 1 >= least)

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``weights`` has one integer per term."""
        if len(rows) == len(self.squares):
            return np.add.reduceat(weights[self.terms] * self.impacts, self.starts[:-1])
        sizes = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[rows] - ends + sizes, sizes)
        return np.add.reduceat(weights[self.terms[at]] * self.impacts[at], ends - sizes)


class Search:
    """The best documents of several queries among the buckets met so far."""

    def __init__(self, queries: list[tuple[int, np.ndarray, np.ndarray]], n_terms: int, most: int):
        self.n_terms, self.most, self.weights = n_terms, most, np.zeros(n_terms, np.int64)
        self.open, self.best = [], {}
        for number, terms, weights in queries:
            order = np.argsort(-weights, kind="stable")
            terms, weights = terms[order], weights[order]
            length, rest = (math.sqrt((weights[k:].astype(float) ** 2).sum()) for k in (0, HEAVY_TERMS))
            heavy = list(zip(terms[:HEAVY_TERMS].tolist(), weights[:HEAVY_TERMS].tolist()))
            self.open.append((number, terms, weights, length, heavy, rest))
            self.best[number] = np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self, number: int) -> int:
        """The score that a further document needs to rank."""
        scores = self.best[number][0]
        return int(scores[-1]) if len(scores) == self.most else 1

    def add(self, ids: np.ndarray, bucket: Bucket) -> None:
        self.open = [q for q in self.open if q[3] * bucket.longest * (1 + 1e-9) + 1 >= self.least(q[0])]
        for number, terms, weights, _, heavy, rest in self.open:
            least = self.least(number)
            rows = bucket.within_reach(heavy, rest, least)
            if not len(rows):
                continue
            self.weights[terms] = weights
            scores = bucket.scores(rows, self.weights)
            self.weights[terms] = 0
            rows, scores = rows[scores >= least], scores[scores >= least]
            scores, found = np.append(self.best[number][0], scores), np.append(self.best[number][1], ids[rows])
            order = np.lexsort((found, -scores))[: self.most]
            self.best[number] = scores[order], found[order]


def one_pass(texts: DataFrame, queries: list[Query], most: int) -> DataFrame:
    """``(number, item_id, doc_id, score)``: each task's best documents for each query."""
    spark = texts.sparkSession
    names = sorted(set().union(*(terms for _, _, terms in queries)))
    known = spark.sparkContext.broadcast({t: k for k, t in enumerate(names)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                words = terms_of(text.as_py())
                own = Counter(w for w in words if w in number)
                sizes.append(len(words))
                terms.extend(number[t] for t in own)
                counts.extend(own.values())
                ends.append(len(terms))
            lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    counted = stored(texts.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0"), "search")
    total = counted.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = {r.term: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weight = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * holding.get(k, 0) + 1))) for k in range(len(names))], np.int64)
    vectors = []
    for number, _, terms in queries:
        own = np.array([known.value[t] for t in terms], np.int64)
        vectors.append((number, own, weight[own] * np.fromiter(terms.values(), np.int64, len(terms))))
    # documents gain less from a term the longer they are against the mean
    damping = F.expr(f"12 * (75 + (25 * n * {total.docs}L) div {max(total.terms, 1)}L)")
    impacts = F.expr("transform(counts, c -> (1000000000L * c) div (1000L * c + damping))")
    ordered = (
        counted.where("size(terms) > 0").withColumn("damping", damping).select("doc_id", "terms", impacts.alias("impacts"))
        .withColumn("length", F.expr("aggregate(impacts, 0D, (sum, x) -> sum + double(x) * x)"))
        .repartitionByRange(F.desc("length"), F.col("doc_id")).sortWithinPartitions(F.desc("length"), "doc_id")
    )
    shared, n_terms, ids = spark.sparkContext.broadcast(vectors), len(names), {number: item for number, item, _ in queries}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = Search(shared.value, n_terms, most), FIRST_BUCKET
        for batch in batches:
            at = 0
            while at < len(batch) and found.open:
                part = batch.slice(at, size)
                terms, impacts = part.column(1), part.column(2)
                starts = terms.offsets.to_numpy().astype(np.int64)
                bucket = Bucket(starts - starts[0], terms.flatten().to_numpy(), impacts.flatten().to_numpy(), n_terms)
                found.add(part.column(0).to_numpy(), bucket)
                at, size = at + size, min(2 * size, MOST_IN_BUCKET)
        rows = [(number, ids[number], d, s) for number, (scores, docs) in found.best.items() for s, d in zip(scores.tolist(), docs.tolist())]
        columns = [pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 4
        yield pa.RecordBatch.from_arrays(columns, ["number", "item_id", "doc_id", "score"])

    return ordered.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "terms", "impacts").mapInArrow(
        search, "number long, item_id long, doc_id long, score long"
    )


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``most`` best documents (``doc_id``, ``text``)
    for each query text (``item_id``, ``text``), ranks from 1, equal scores by ``doc_id``.

    With N documents that have a term, L terms in all of them, n terms in a document and df
    documents that hold a term, the term weighs ``floor(1000 ln((2N+2) / (2df+1)))`` and adds
    its weight times ``1e9 tf div (1000 tf + 12 m)``, where m is ``75 + 25 n N div L``. Repeated terms of
    a query count each time.

    Null and empty texts match nothing; only documents that score above 0 are returned. Rows
    that repeat an id are ranked each for itself, documents as well as queries; documents
    without an id come last among equals. Other columns are ignored. Queries are taken in
    groups of bounded size, each with a pass over all documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    queries = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").cast("binary").alias("text"))
    found = reduce(DataFrame.unionByName, [one_pass(texts, group, most) for group in query_passes(queries)])
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"
    )
