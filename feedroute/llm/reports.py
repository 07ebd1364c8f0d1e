"""One function of ``(spark, folder)`` per operator, over the folder's corpus tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute.llm.contamination import benchmark_hits
from feedroute.llm.lexical_search import ranked_documents
from feedroute.llm.near_copies import near_copy_groups
from feedroute.llm.near_vectors import near_vector_groups
from feedroute.llm.packing import pack_documents
from feedroute.llm.page_text import main_text
from feedroute.llm.passages import without_repeats
from feedroute.llm.pseudonyms import pseudonymise
from feedroute.llm.repeated_bytes import without_repeated_bytes
from feedroute.llm.secrets import BASE_RULES, secret_spans
from feedroute.llm.tables import corpus
from feedroute.llm.token_files import read_token_files, write_token_files
from feedroute.llm.toxicity import with_toxicity
from feedroute.session import work_dir

END_ID = 2
KEY_VARIABLE = "PSEUDONYM_KEY"


def pseudonym_key() -> str:
    """The key of one's own, or a new one: then pseudonyms are linked within a run, not between runs."""
    return os.environ.get(KEY_VARIABLE) or secrets.token_hex(16)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links and component at a cosine of 0.98 within its label."""
    return near_vector_groups(corpus(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one that stays."""
    return near_copy_groups(corpus(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages that stand elsewhere already."""
    return without_repeats(corpus(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with personal data replaced, with what was replaced."""
    return pseudonymise(corpus(spark, folder, "documents"), pseudonym_key())


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    hits = benchmark_hits(corpus(spark, folder, "documents"), corpus(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("hit_words") > 0).alias("contaminated"),
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: counts by kind, and their places as text."""
    found = secret_spans(corpus(spark, folder, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(r.kind) for r in BASE_RULES),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def token_file_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read every record back."""
    files = write_token_files(
        corpus(spark, folder, "documents"), work_dir(spark, "token-files"), tokenizer_file("byte_bpe_50k.json"), END_ID
    )
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    pieces = pack_documents(corpus(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def held_out() -> Column:
    """Whether a row's label is kept from training: every fifth by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, with the labelled examples behind it."""
    scored = with_toxicity(corpus(spark, folder, "documents"), corpus(spark, folder, "labels"), ~held_out())
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = main_text(corpus(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return ranked_documents(corpus(spark, folder, "documents"), corpus(spark, folder, "benchmark"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that stand elsewhere too."""
    done = without_repeated_bytes(corpus(spark, folder, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
