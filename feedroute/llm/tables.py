"""Reading corpus tables and splitting texts into words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute.session import work_dir

# Characters between words once a text is in lower case: all of ASCII but digits and a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def split_words(lowered: Column) -> Column:
    """The words of a text already in lower case; null has none."""
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def word_hashes(text: Column) -> Column:
    """One 64-bit hash per word of a text, case ignored."""
    return F.transform(split_words(F.lower(text)), lambda w: F.xxhash64(w))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a new folder in the session's shared work folder and read from there."""
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column has yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
