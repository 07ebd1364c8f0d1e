"""Ranked search, repeated bytes and hard negatives against plain versions. All texts are made up."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from feedroute.llm import lexical_search
from feedroute.llm.hard_negatives import CURVE_BITS, Mining, curve_places, hard_negatives
from feedroute.llm.lexical_search import ranked_documents
from feedroute.llm.repeated_bytes import without_repeated_bytes

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ranked(docs, items, most):
    """Every document scored for every query."""
    words = [(i, TERMS.findall((t or "").translate(LOWER))) for i, t in docs]
    words = [(i, w) for i, w in words if w]
    n_docs, n_terms = len(words), sum(len(w) for _, w in words)
    held = Counter(t for _, w in words for t in set(w))
    made = []
    for item, text in items:
        query, scores = Counter(TERMS.findall((text or "").translate(LOWER))), []
        for doc_id, w in words:
            m, tf = 75 + 25 * len(w) * n_docs // n_terms, Counter(w)
            score = sum(
                k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                for t, k in query.items() if t in tf
            )
            scores += [(-score, doc_id is None, doc_id)] * (score > 0)
        made += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:most], 1)]
    return Counter(made)


def test_ranked_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 12)  # several passes
    rng = random.Random(4)
    words = ["Äpfel", "é1", "AA", "aa", "x"] + [a + b for a in "bcdfg" for b in "aeiou"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=n))
    docs = [(k, text(rng.choice([1, 5, 40, 400]))) for k in range(300)]
    docs += [(300, None), (301, ""), (302, "?! \t"), (303, "x" * 50_000), (304, "aa " * 20_000), (None, "ba ba be"), (7, "ba be"), (7, "ba be"), (305, "ba be")]
    items = [(k, text(9)) for k in range(12)] + [(12, None), (13, ""), (14, "nowhere"), (15, "ba be Ba"), (15, "AA")]
    d = spark.createDataFrame([(*r, 1, "c") for r in docs], "doc_id long, text string, score int, rank string")
    i = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, doc_id int")
    assert Counter(tuple(r) for r in ranked_documents(d, i, 6).collect()) == ranked(docs, items, 6)
    assert ranked_documents(d.limit(0), i).isEmpty() and ranked_documents(d, i.limit(0)).isEmpty()


def without_repeats(docs, depth):
    """Every string of ``depth`` bytes counted at every place."""
    data = [(i, (t or "").encode()) for i, t in docs]
    count = Counter(d[p : p + depth] for _, d in data for p in range(len(d) - depth + 1))
    made = []
    for doc_id, d in data:
        gone = {q for p in range(len(d) - depth + 1) if count[d[p : p + depth]] > 1 for q in range(p, p + depth)}
        made.append((doc_id, len(d), len(gone), sum(q - 1 not in gone for q in gone), bytes(b for q, b in enumerate(d) if q not in gone)))
    return Counter(made)


def test_repeated_bytes(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abé ") for _ in range(rng.randint(1, 400))) for _ in range(30)]
    piece = lambda b: b[rng.randrange(len(b)) :][: rng.randint(5, 150)]
    docs = [(k, "".join(map(piece, rng.choices(base, k=rng.randint(1, 4))))) for k in range(100)]
    docs += [(200, "a" * 500), (200, "a" * 500), (201, None), (None, ""), (202, "a" * 100), (203, "ab" * 100), (None, "b" * 24), (204, "b" * 24)]
    d = spark.createDataFrame([(*r, 1, "c") for r in docs], "doc_id long, text string, hash int, place string")
    for depth in (9, 24, 60):
        found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_bytes(d, depth).collect()]
        assert Counter(found) == without_repeats(docs, depth)
    assert without_repeated_bytes(d.limit(0)).isEmpty()


def test_repeated_bytes_of_a_very_long_text(spark):
    rng = random.Random(6)
    text = "".join(rng.choices("abcdefgh", k=1_400_000))  # longer than what is hashed at a time
    edge = (1 << 20) - 100
    docs = [(1, text), (2, "start " + text[edge : edge + 300]), (3, text[1_300_000:1_300_199])]
    found = {r.doc_id: (r.n_removed, r.n_spans, r.size) for r in without_repeated_bytes(
        spark.createDataFrame(docs, "doc_id long, text string")).withColumn("size", F.octet_length("kept")).collect()}
    assert found == {1: (300, 1, 1_399_700), 2: (300, 1, 6), 3: (0, 0, 199)}


def mined(rows, positives, negatives):
    """Every row scored for every anchor (ids divisible by 5)."""
    rows = [(i, [math.floor(256 * x) for x in e], l) for i, e, l in rows
            if None not in (i, e, l) and all(x is not None and math.isfinite(x) for x in e)]
    made = []
    for a, (anchor, vector, label) in enumerate(rows):
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for k, (i, v, l) in enumerate(rows) if k != a)
        for top, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -80 * top <= -100 * s[0] <= -100 * top][:negatives]
            made += [(anchor, positive, rank, i, -top, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return Counter(made)


def test_hard_negatives(spark):
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    near = lambda c: [round(x + rng.gauss(0, 0.2), 1) for x in c]
    rows = [(k, near(rng.choice(centres)), rng.choice([0, 0, 1, 2])) for k in range(400)]
    bad = [[1.0, None], [float("nan")] * 6, [float("inf")] * 6, None]
    rows += [(1000 + 5 * k, v, 1) for k, v in enumerate(bad)] + [(None, near(centres[0]), 1), (1100, near(centres[0]), None)]
    rows += [rows[5], rows[5], (5, near(centres[1]), 2), (1105, [], 1), (1110, [1.0, 2.0], 0), (1115, [0.0] * 6, 0), (1120, near(centres[2]), 77)]
    d = spark.createDataFrame([(*r, 1, "c") for r in rows], "vec_id long, embedding array<float>, label int, score int, block string")
    exact = [(r.vec_id, r.embedding, r.label) for r in d.collect()]
    for block in (16, 1024):
        found = hard_negatives(d, F.col("vec_id") % 5 == 0, positives=3, negatives=4, block=block)
        assert Counter(tuple(r) for r in found.collect()) == mined(exact, 3, 4)
    assert hard_negatives(d.limit(0), F.lit(True)).isEmpty() and hard_negatives(d, F.lit(False)).isEmpty()


def test_the_curve_visits_neighbours():
    side = 1 << CURVE_BITS
    points = np.array([(a, b) for a in range(side) for b in range(side)])
    path = points[sorted(range(len(points)), key=curve_places(points).__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_zones_rule_out_blocks():
    """Only blocks whose range of scores meets an anchor's window are read."""
    mining = Mining(2, 1000, 1, 1, 80, 4)
    ints = lambda *x: np.array(x, np.int32).tobytes()
    longs = lambda *x: np.array(x, np.int64).tobytes()
    zone = lambda block, low, high, label: {"block": block, "labels_from": label, "labels_to": label, "low": ints(*low), "high": ints(*high)}
    zones = [zone(1, (8, 0), (9, 1), 2), zone(2, (1, 0), (2, 1), 2), zone(3, (20, 0), (30, 1), 2), zone(4, (8, 0), (9, 1), 1)]
    row = {"pack": 0, "ids": longs(5), "labels": longs(1), "vectors": ints(10, 0), "positive_scores": longs(100), "zones": zones}
    (chosen,) = mining.choose(mining.may_hold_negatives)([pa.RecordBatch.from_pylist([row])])
    assert chosen.column("block").to_pylist() == [1]
