"""Toxicity of texts by their nearest labelled examples.

Whole texts are TF-IDF vectors, in which terms that tell the labels apart weigh most. The
examples stand in an inverted index cut into blocks, each with its largest weight per term: the sum
of these bounds every cosine in a block. The most promising blocks are read first, then, at
once, all others that may still hold a nearer example. The neighbours vote, the nearer the stronger.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedroute.llm.lexical_search import terms_of
from feedroute.llm.tables import unused
from feedroute.operators.joins import join_bounded
from feedroute.session import checkpoint_root

# Labelled examples in the index: a sample of distinct texts by hash of the id, half of them
# toxic as far as there are so many.
MOST_EXAMPLES = 2048
NEIGHBOURS = 25
BLOCK, FIRST_BLOCKS = 128, 2
# A term has half its full weight if its share among toxic texts is so many standard errors off,
# and at least the share FAINT of it.
HALF_Z, FAINT = 5.0, 0.01
# Votes that the overall share of toxic examples counts for.
PRIOR_VOTES = 0.5


def words_of(text: str | None) -> list[bytes]:
    """The words of a whole text in lower case."""
    return terms_of((text or "").lower().encode())


def term_weights(docs: int, held: np.ndarray, labelled: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """IDF of each term times how well it tells the labels apart. ``held`` counts the documents
    with the term, ``labelled`` those of them with a label, ``toxic`` those labelled toxic."""
    spread = np.sqrt(np.maximum(labelled, 1) * max(share * (1 - share), 1e-9))
    z = np.where(labelled >= 5, np.abs(toxic - labelled * share) / spread, 0)
    return (1 + np.log((1 + docs) / (1 + held))) * (FAINT + (1 - FAINT) * z**4 / (z**4 + HALF_Z**4))


def calibration(votes: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and shift of the logistic curve from log-odds of votes to those of the label (Platt
    scaling), if a ``share`` of all texts is toxic. Newton's method; soft targets keep it finite."""
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    if not n.all():
        return 1.0, 0.0
    target, weight = np.array([1 / (n[0] + 2), (n[1] + 1) / (n[1] + 2)])[toxic], np.array([(1 - share) / n[0], share / n[1]])[toxic]
    x, fit = np.stack([votes, np.ones_like(votes)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ fit))
        slope = x.T @ (weight * (p - target)) + 1e-4 * (fit - [1, 0])
        fit = fit - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), slope).clip(-1, 1)
    return float(max(fit[0], 0)), float(fit[1])


class Examples:
    """A block-max inverted index over unit vectors of labelled examples."""

    def __init__(self, terms: list[bytes], term_weight: np.ndarray, texts: list[str | None], toxic: np.ndarray, ids: np.ndarray, share: float):
        self.term, self.term_weight, self.overall = {t: k for k, t in enumerate(terms)}, term_weight, share
        vectors = [self.vector(t) for t in texts]
        # examples with the same heaviest term stand together, which keeps the bounds of blocks tight
        heaviest = [int(t[np.argmax(w)]) if len(t) else -1 for t, w in vectors]
        order = sorted((k for k in range(len(ids)) if len(vectors[k][0])), key=lambda k: (heaviest[k], ids[k]))
        self.toxic, self.ids = toxic[order], ids[order]
        self.blocks = -(-len(order) // BLOCK)
        row = np.repeat(np.arange(len(order)), [len(vectors[k][0]) for k in order])
        term = np.concatenate([vectors[k][0] for k in order] or [np.empty(0, np.int64)])
        weight = np.concatenate([vectors[k][1] for k in order] or [np.empty(0)])
        cell = term * self.blocks + row // BLOCK
        by_cell = np.argsort(cell, kind="stable")
        self.row, self.weight = row[by_cell].astype(np.int32), weight[by_cell]
        self.first = np.r_[0, np.cumsum(np.bincount(cell, minlength=len(terms) * self.blocks))].astype(np.int32)
        most = np.zeros(len(terms) * self.blocks)
        np.maximum.at(most, cell, weight)
        self.most = most.reshape(len(terms), self.blocks)
        # each example's votes by its neighbours, itself left out
        self.slope, self.shift = 1.0, 0.0
        votes = np.array([self.votes(*vectors[k], without=row)[0] for row, k in enumerate(order)])
        self.slope, self.shift = calibration(votes, self.toxic, share)

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Terms of the whole text that the examples have, and their weights, of length one together."""
        counts = Counter(words_of(text))
        known = list(counts.keys() & self.term.keys())
        terms = np.fromiter(map(self.term.__getitem__, known), np.int64, len(known))
        order = np.argsort(terms)
        terms, found = terms[order], np.fromiter(map(counts.__getitem__, known), float, len(known))[order]
        weight = (1 + np.log(found)) * self.term_weight[terms]
        return terms, weight / np.linalg.norm(weight) if len(terms) else weight

    def cosines(self, terms: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Cosines with all examples, as far as they stand in ``blocks`` (elsewhere 0)."""
        if len(blocks) == self.blocks:  # the blocks of a term follow each other
            start, end = self.first[terms * self.blocks], self.first[(terms + 1) * self.blocks]
        else:
            cell = (terms[:, None] * self.blocks + blocks).ravel()
            start, end, weight = self.first[cell], self.first[cell + 1], np.repeat(weight, len(blocks))
        size = end - start
        at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        return np.bincount(self.row[at], self.weight[at] * np.repeat(weight, size), len(self.ids))

    def nearest(self, terms: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the NEIGHBOURS nearest examples, ties by row."""
        bounds = weight @ self.most[terms]
        order = np.argsort(-bounds, kind="stable")
        first, others = order[:FIRST_BLOCKS], order
        if bounds[order[len(order) // 2]] < bounds[first[-1]] / 2:  # else few blocks could be ruled out
            found = self.cosines(terms, weight, first)
            least = np.partition(found, -NEIGHBOURS)[-NEIGHBOURS] if len(found) > NEIGHBOURS else 0.0
            others = order[FIRST_BLOCKS:][bounds[order[FIRST_BLOCKS:]] >= least - 1e-12]
        if len(others) > self.blocks // 2:
            found = self.cosines(terms, weight, np.arange(self.blocks))
        elif len(others):
            found = found + self.cosines(terms, weight, others)
        found = found.round(12)
        if len(found) > NEIGHBOURS:
            least = np.partition(found, -NEIGHBOURS)[-NEIGHBOURS]
            rows = np.flatnonzero((found >= least) & (found > 0))
        else:
            rows = np.flatnonzero(found > 0)
        rows = rows[np.lexsort((rows, -found[rows]))][:NEIGHBOURS]
        return rows, found[rows]

    def votes(self, terms: np.ndarray, weight: np.ndarray, without: int = -1) -> tuple[float, np.ndarray]:
        """Log-odds of the neighbours' votes for the toxic label, and the neighbours."""
        rows, cosines = self.nearest(terms, weight)
        votes = 1 / (0.05 + 1 - np.minimum(cosines, 1)) / 20 * (rows != without)  # an equal vector has one vote
        share = (votes @ self.toxic[rows] + PRIOR_VOTES * self.overall) / (votes.sum() + PRIOR_VOTES)
        return math.log(share / (1 - share)), rows

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Likelihood of the toxic label, and the ids of the nearest examples."""
        terms, weight = self.vector(text)
        if not len(terms) or not self.blocks:
            return float(self.overall), []
        votes, rows = self.votes(terms, weight)
        return 1 / (1 + math.exp(-max(min(self.slope * votes + self.shift, 30), -30))), self.ids[rows[:5]].tolist()


def with_toxicity(
    docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
    score_col: str = "score", evidence_col: str = "evidence",
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``evidence``, the ids of up to five of the nearest
    labelled examples.

    Examples are a sample of MOST_EXAMPLES of the distinct texts whose id has a 0 or 1 in
    ``labels`` (``doc_id``, ``toxic``) and for which ``learn_from`` holds; copies of a text count once, as
    toxic if any of them is. How many documents hold a term, and how its labels fall, is counted
    over all texts. A text without any of the examples' terms (also a null or empty one) scores
    the overall share of toxic examples; without labels all do. Columns of ``docs`` with the names of the
    new ones are overwritten.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    known = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("long").alias("toxic"))
    chosen = texts if learn_from is None else texts.where(learn_from)
    labelled = join_bounded(chosen.select("doc_id", "hash"), known, "doc_id")
    labelled = labelled.groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")).checkpoint()
    total = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    share = (total.toxic + 0.5) / (total.n + 1)
    drawn = lambda label, most: labelled.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id", "hash").limit(most)
    few = min(total.toxic, total.n - total.toxic, MOST_EXAMPLES // 2)
    rare = int(total.toxic <= total.n - total.toxic)
    sample = drawn(rare, few).union(drawn(1 - rare, MOST_EXAMPLES - few))
    sample = texts.join(F.broadcast(sample), ["doc_id", "hash"]).dropDuplicates(["doc_id", "hash"])
    sample = sample.select("doc_id", "toxic", "text").toPandas().sort_values(["doc_id", "text"], kind="stable")
    terms = sorted(set().union(*map(words_of, sample["text"])))
    number = spark.sparkContext.broadcast({t: k for k, t in enumerate(terms)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, n = number.value, 0
        held = np.zeros((3, len(index)), np.int64)  # texts with the term, with a label too, labelled toxic
        for batch in batches:
            found = [[], [], []]
            for text, toxic in zip(batch["text"], batch["toxic"]):
                own = [index[t] for t in set(words_of(text)) & index.keys()]
                for rows in found[: 1 if toxic != toxic else 2 + int(toxic)]:
                    rows.extend(own)
            for row, own in zip(held, found):
                row += np.bincount(np.array(own, np.int64), minlength=len(index))
            n += len(batch)
        some = np.flatnonzero(held[0])
        yield pd.DataFrame({"term": np.r_[-1, some], "n": np.r_[n, held[0][some]], "labelled": np.r_[0, held[1][some]], "toxic": np.r_[0, held[2][some]]})

    marked = join_bounded(texts, labelled, ["doc_id", "hash"], "left").select("text", F.col("toxic").cast("double").alias("toxic"))
    counts = marked.mapInPandas(count, "term long, n long, labelled long, toxic long").groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("n", "labelled", "toxic"))
    ).toPandas().set_index("term").reindex(range(-1, len(terms)), fill_value=0)
    by_term = counts.iloc[1:]
    weights = term_weights(
        int(counts["n"].iloc[0]), *(by_term[c].to_numpy(np.int64) for c in ("n", "labelled", "toxic")), share
    )
    index = spark.sparkContext.broadcast(
        Examples(terms, weights, sample["text"].to_list(), sample["toxic"].to_numpy(np.int64), sample["doc_id"].to_numpy(np.int64), share)
    )

    @F.pandas_udf("struct<score:double,evidence:array<long>>")
    def scored(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.value.score(t) for t in column], columns=["score", "evidence"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (score_col, evidence_col)]
    both = unused(docs, "scored")
    done = docs.select(*kept, scored(F.col(text_col).cast("string")).alias(both))
    return done.select(*kept, F.col(both)["score"].alias(score_col), F.col(both)["evidence"].alias(evidence_col))
