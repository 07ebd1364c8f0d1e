"""Read landed feed files, as a table or as a stream, into records.

Files are read with Spark's text source (one row per line, ``\\n`` separated, so
a Windows ``\\r`` stays on the line and is dropped by the parser) and parsed with
the JVM-side record parser. Every row keeps the file it came from
(``source_path``, percent-decoded) and its position (``block_start`` and a
per-task increasing ``pos``), which together give the file's line order
without a global sort.

Streams read sub-folders too (``in/<day>/<file>``), skip hidden and in-flight
files like every Spark file source, and read files of any age: the default
``maxFileAge`` of 7 days would silently skip a file landing with an old
modification time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute import fs
from feedroute.functions import paths as P
from feedroute.operators.parsing import parse_lines

# Files of any age are read (a very large maxFileAge); see the module docstring.
MAX_FILE_AGE = "365000d"


def _reader(reader, newest_first: bool, files_per_batch: int | None, max_file_age: str):
    reader = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    reader = reader.option("maxFileAge", max_file_age)
    if newest_first:
        reader = reader.option("latestFirst", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(int(files_per_batch)))
    return reader


def with_source(raw: DataFrame) -> DataFrame:
    """source_path (decoded), block_start and line of rows of the text source."""
    return raw.select(
        P.percent_decode(F.col("_metadata.file_path")).alias("source_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def with_position(batch: DataFrame) -> DataFrame:
    """Add ``pos``, increasing along each file block, to a batch of raw lines.

    Taken right after the scan, before any shuffle; with ``block_start`` it
    orders a file's lines. (Streams add it per micro-batch.)
    """
    return batch.withColumn("pos", F.monotonically_increasing_id())


def feed_stream(
    spark: SparkSession,
    input_dir: str | list[str],
    newest_first: bool = False,
    files_per_batch: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """A streaming DataFrame of raw lines: source_path, block_start, line.

    Of several folders, each keeps its own order and its own ``files_per_batch``: a micro-batch takes
    the next files of every folder, so a stream needs as many batches as its longest backlog.
    """
    folders = [input_dir] if isinstance(input_dir, str) else input_dir
    read = lambda folder: with_source(_reader(spark.readStream, newest_first, files_per_batch, max_file_age).load(folder))
    return reduce(DataFrame.unionByName, map(read, folders))


def feed_table(spark: SparkSession, input_dir: str | list[str]) -> DataFrame:
    """The rows of ``feed_stream`` plus ``pos``, for a one-off batch read of a folder."""
    return with_position(with_source(_reader(spark.read, False, None, MAX_FILE_AGE).load(input_dir)))


def feed_files(raw: DataFrame) -> DataFrame:
    """The files of a ``feed_table`` (``source_path``), also those without lines.

    They come from the listing that its rows are read by, so no file can land in between.
    """
    listed = raw.sparkSession.createDataFrame([(f,) for f in fs.input_files(raw)], "file string")
    # rows name local files with one slash
    return listed.select(P.percent_decode(F.regexp_replace("file", "^file:///", "file:/")).alias("source_path"))


def parse_feed(raw: DataFrame) -> DataFrame:
    """Records of raw lines (blank lines dropped): the raw columns but the line,
    six fields, field_count, malformed."""
    return parse_lines(raw, line="line")
