"""Benchmark passages in documents, found by winnowed fingerprints and exact windows.

Only column expressions and joins are used. A window is a run of ``SPAN`` words of an
item. Its fingerprint is the smallest hash of the word grams in it, so equal windows have
equal fingerprints and no shared window can be missed, while neighbouring windows mostly
have the same one. Documents and items are joined on fingerprints; the windows behind a
match are then compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedroute.llm.tables import split_words
from feedroute.operators.joins import join_bounded
from feedroute.session import checkpoint_root

# An item counts as found where this many of its consecutive words occur, or all of fewer.
SPAN = 10
# Words in a fingerprinted gram.
GRAM = 4


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def with_prints(rows: DataFrame, span: int) -> DataFrame:
    """Rows of at least ``span`` words with ``prints``, the fingerprint of each window."""
    gram = min(GRAM, span)
    words = ", ".join(f"hashed[i + {k}]" for k in range(gram))
    grams = ", ".join(f"grams[i + {k}]" for k in range(span - gram + 1))
    least = f"least({grams})" if span > gram else grams
    # each array is named more than once in the next step, which keeps it from being computed again per element
    return (
        rows.where(F.size("words") >= span)
        .withColumn("hashed", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("grams", F.expr(f"transform(sequence(0, size(hashed) - {gram}), i -> xxhash64({words}))"))
        .withColumn("prints", F.expr(f"transform(sequence(0, size(grams) - {span - gram + 1}), i -> {least})"))
        .drop("hashed", "grams")
    )


def windows_at(starts: Column, span: int) -> Column:
    """The windows at these starts as ``(start, window)``, built before they become rows."""
    at = lambda i: F.struct(i.alias("start"), F.array_join(F.slice("words", i + 1, span), " ").alias("window"))
    return F.inline(F.transform(starts, at))


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``(doc_id, text, n_words, hit_words, items)``, one row per row of ``docs``.

    ``hit_words`` counts the words inside any occurrence of an item's window and ``items``
    lists the ids of those items as sorted strings. Texts that are null or hold no word have
    no words and no hits. An item without words is never found; one without an id marks words but isn't listed.
    Repeated rows get equal results. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text")).withColumn("words", split_words(ascii_lower(F.col("text"))))
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), split_words(ascii_lower(F.col(item_text_col).cast("string"))).alias("words")
    ).where(F.size("words") > 0)
    # at most SPAN different window lengths, whatever the number of items
    spans = [r[0] for r in items.select(F.least(F.size("words"), F.lit(SPAN)).alias("span")).distinct().collect()]
    found = None
    for span in sorted(spans):
        own = items.where(F.size("words") == span if span < SPAN else F.size("words") >= SPAN)
        own = with_prints(own, span)
        # a bare array column here would be pushed down as a filter and computed for each of its own elements
        sought = own.select(F.explode(F.array_distinct("prints")).alias("print")).distinct()
        windows = (
            own.select("item", windows_at(F.sequence(F.lit(0), F.size("words") - span), span))
            .groupBy("window")
            .agg(F.collect_set("item").alias("items"))
        )
        printed = with_prints(rows.select("key", "words"), span)
        met = join_bounded(printed.select("key", F.explode(F.array_distinct("prints")).alias("print")), sought, "print", "left_semi")
        met = met.groupBy("key").agg(F.collect_set("print").alias("met")).checkpoint()
        # the windows of a document that share a fingerprint with an item
        again = with_prints(join_bounded(rows.select("key", "words"), met, "key"), span)
        starts = F.expr(
            "filter(transform(prints, (p, i) -> if(array_contains(met, p), i, null)), i -> i is not null)"
        )
        hits = join_bounded(again.select("key", windows_at(starts, span)), windows, "window")
        hits = hits.select("key", "start", F.lit(span).alias("span"), "items")
        found = hits if found is None else found.union(hits)
    counts = rows.select("key", "doc_id", "text", F.size("words").alias("n_words"))
    if found is None:
        return counts.select("doc_id", "text", "n_words", F.lit(0).alias("hit_words"), F.array().cast("array<string>").alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("places", lambda x: F.sequence(x["start"], x["start"] + x["span"] - 1))))
    by_doc = (
        found.groupBy("key")
        .agg(F.collect_set(F.struct("start", "span")).alias("places"), F.collect_set("items").alias("items"))
        .select("key", F.size(covered).alias("hit_words"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
        .checkpoint()
    )
    return join_bounded(counts, by_doc, "key", "left").select(
        "doc_id", "text", "n_words", F.coalesce("hit_words", F.lit(0)).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
