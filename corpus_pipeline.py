"""A corpus cleaned and packed for training, in stages.

Each stage takes ``(spark, docs, folder)``: the documents its predecessor kept and the folder
with the tables beside them. What it returns is written as Parquet and read again as the
next stage's documents, so a lost executor costs a stage's tasks, not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute.llm.contamination import benchmark_hits
from feedroute.llm.near_copies import near_copy_groups
from feedroute.llm.packing import pack_documents
from feedroute.llm.pseudonyms import pseudonymise
from feedroute.llm.reports import END_ID, pseudonym_key, tokenizer_file
from feedroute.llm.tables import corpus, unused
from feedroute.llm.toxicity import with_toxicity
from feedroute.session import work_dir

# A document leaves if its toxic label is at least this likely.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that don't read like those labelled toxic; all labels teach."""
    score, evidence = unused(docs, "score"), unused(docs, "evidence")
    scored = with_toxicity(docs, corpus(spark, folder, "labels"), score_col=score, evidence_col=evidence)
    return scored.where(F.col(score) < TOXIC).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, and one row of each document.

    A document is known by its id and text together, so different texts under one id stay.
    """
    key = unused(docs, "document")
    docs_by_key = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = near_copy_groups(docs_by_key, id_col=key).withColumnRenamed("doc_id", key)
    dropped = groups.where("not kept").select(key).distinct()
    repeated = groups.where("kept").groupBy(key).count().where("count > 1").select(key).checkpoint()
    left = docs_by_key.join(dropped, key, "left_anti")
    once = left.join(repeated, key, "left_semi").dropDuplicates([key])
    return left.join(repeated, key, "left_anti").unionByName(once).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    hits = benchmark_hits(docs, corpus(spark, folder, "benchmark")).where("hit_words > 0")
    key = unused(docs, "document")
    found = hits.select(F.xxhash64("doc_id", "text").alias(key)).distinct()
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(found, key, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with pseudonyms in place of personal data."""
    return pseudonymise(docs, pseudonym_key(), kinds_col=unused(docs, "replaced")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences for training, one row per piece of a document."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_copy),
    ("contamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; their results lie in the shared work folder."""
    docs, root = corpus(spark, folder, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
