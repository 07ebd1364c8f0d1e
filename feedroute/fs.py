"""Small Hadoop FileSystem helpers for publishing files.

Data never passes through these calls: they list, rename and remove paths on
whatever file system a path names (local, HDFS, object stores), using the
session's Hadoop configuration.
"""

from __future__ import annotations

import posixpath
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


@lru_cache(1)
def _path_class(jvm):
    """Hadoop's ``Path``; looking a class up by name takes several calls."""
    return jvm.org.apache.hadoop.fs.Path


def _fs(spark: SparkSession, path: str):
    hpath = _path_class(spark.sparkContext._jvm)(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of one file."""
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).getLen()


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches a glob (or a plain path exists)."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return _joined(spark, spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found)) if found else []


def qualified(spark: SparkSession, path: str) -> str:
    """The path with scheme and authority, so that two spellings of one folder compare equal."""
    fs, p = _fs(spark, path)
    uri = fs.makeQualified(p).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{posixpath.normpath(uri.getPath())}"


class OverlapError(ValueError):
    """The output folder equals, contains or lies inside the input folder."""


def check_apart(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Fail if the folders overlap, however they are spelled."""
    i, o = qualified(spark, input_dir), qualified(spark, output_dir)
    if i == o or o.startswith(i + "/") or i.startswith(o + "/"):
        raise OverlapError(f"output {output_dir} overlaps input {input_dir}")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def _joined(spark: SparkSession, java_array) -> list[str]:
    """A Java array as a Python list in one gateway call (joined on the JVM side)."""
    text = spark.sparkContext._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(java_array).mkString("\n")
    return [t for t in str(text).split("\n") if t] if text else []


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Decoded paths of the data files under a folder, at any depth.

    Listed by Spark's file index (hidden ``_x`` and ``.x`` entries skipped, large
    folders listed by a distributed job) and handed over in one call.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    reader = spark._jsparkSession.read().format("text").option("recursiveFileLookup", "true")
    return [unquote(f) for f in _joined(spark, reader.load(path).inputFiles())]


def input_files(df: DataFrame) -> list[str]:
    """Encoded paths of the files that a DataFrame reads, as listed when it was made."""
    return _joined(df.sparkSession, df._jdf.inputFiles())


def list_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Decoded paths of the files matching a glob (e.g. ``<folder>/*.commit``)."""
    reader = spark._jsparkSession.read().format("text")
    try:
        return [unquote(f) for f in _joined(spark, reader.load(pattern).inputFiles())]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to a new path ``dst`` (its parent is created)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically move file ``src`` to ``dst``, replacing an earlier ``dst``.

    Readers see either the old or the new file, never a missing or partial one: a free
    name takes a plain rename, a taken one ``FileContext.rename`` with ``OVERWRITE``.
    """
    fs, p = _fs(spark, dst)
    if not fs.exists(p):
        fs.mkdirs(p.getParent())
        if fs.rename(_fs(spark, src)[1], p):
            return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(s.toUri(), conf)
    fc.mkdir(d.getParent(), jvm.org.apache.hadoop.fs.permission.FsPermission.getDirDefault(), True)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    arr = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = overwrite
    fc.rename(s, d, arr)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest or a marker), replacing an earlier one."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
