"""Stages of the corpus pipeline, and toxicity's neighbours. Texts, labels and personal data are made up."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline as pipeline
from feedroute.llm.toxicity import BLOCK, NEIGHBOURS, Examples, term_weights, words_of

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "n r s t l nd st rk m x".split()]
CLASHING = ["score", "evidence", "replaced", "document", "masked", "scored", "_key", "kept", "hash"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(k, int(k % 4 == 0)) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, "one two three four five six seven eight nine ten eleven twelve")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def frame(spark, rows):
    """Documents with columns of the names that the stages use inside."""
    schema = "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([(*r, *(f"{c} {r[0]}" for c in CLASHING)) for r in rows], schema)


def left(stage, spark, docs, folder):
    """(id, text) of what a stage keeps; other columns must be as they were."""
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHING)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_toxic_documents_leave(spark, folder):
    rng = random.Random(1)
    rows = [(k, prose(rng, 40) + (" vile rotten" if k % 4 == 0 else "")) for k in range(220)] + [(500, None), (501, ""), (None, "ban")]
    assert left(pipeline.drop_toxic, spark, frame(spark, rows), folder) == sorted((r for r in rows if r[0] is None or r[0] >= 500 or r[0] % 4), key=str)


def test_one_copy_stays_and_different_texts_under_an_id_do(spark, folder):
    rng = random.Random(2)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (1, b), (1, b), (2, c), (3, c + " more"), (4, None), (None, prose(rng, 9))]
    kept = left(pipeline.keep_one_copy, spark, frame(spark, rows), folder)
    assert {(1, a), (1, b), (4, None), rows[-1]} <= set(kept) and len(kept) == 5


def test_contaminated_documents_leave(spark, folder):
    rows = [(1, "see one two three four five six seven eight nine ten"), (1, "one two three"), (2, None), (None, "ten")]
    assert left(pipeline.drop_contaminated, spark, frame(spark, rows), folder) == sorted(rows[1:], key=str)


def test_personal_data_is_masked(spark, folder):
    rows = [(1, "call +1 212 555 0147 now"), (2, "plain"), (3, None)]
    kept = left(pipeline.mask_personal_data, spark, frame(spark, rows), folder)
    assert kept[1:] == rows[1:] and kept[0] != rows[0] and len(kept[0][1]) == len(rows[0][1])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_all_documents_are_packed(spark, folder):
    docs = frame(spark, [(1, "one two"), (2, None)])
    assert {r.doc_id for r in pipeline.pack_sequences(spark, docs, folder).collect()} == {1, 2}


def test_neighbours_equal_brute_force_cosine():
    rng = random.Random(3)
    toxic = np.array([k % 5 == 0 for k in range(6 * BLOCK)], np.int64)
    texts = [prose(rng, rng.choice([1, 5, 60])) + " vile" * int(t) for t in toxic]
    terms = sorted(set().union(*map(words_of, texts)))
    held = [set(words_of(t)) for t in texts]
    count = np.array([sum(t in h for h in held) for t in terms])
    bad = np.array([sum(t in h for h, y in zip(held, toxic) if y) for t in terms])
    index = Examples(terms, term_weights(len(texts), count, count, bad, 0.2), texts, toxic, np.arange(len(texts)), 0.2)
    dense = np.zeros((len(texts), len(terms)))
    for k, text in enumerate(texts):
        at, weight = index.vector(text)
        dense[k, at] = weight
    for text in [*(prose(rng, 30) for _ in range(20)), *(prose(rng, 20) + " vile" for _ in range(20)), "ban", texts[0]]:
        at, weight = index.vector(text)
        want = np.sort(dense[:, at] @ weight)[::-1][:NEIGHBOURS]
        rows, found = index.nearest(at, weight)
        assert np.allclose(found, want[want > 1e-12], atol=1e-9)
        assert np.allclose(dense[index.ids[rows]][:, at] @ weight, found, atol=1e-9)
