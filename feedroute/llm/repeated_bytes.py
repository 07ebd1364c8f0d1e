"""Bytes of documents that lie in a string of a threshold length which stands elsewhere too.

The suffixes that start at each byte are sorted by most significant digit, and only as deep as
the threshold: those still equal there start the repeated strings. Each pass deals suffixes
by a longer part of their text and drops those left alone. To keep the table far smaller
than the texts, neighbouring suffixes go together as a cell. Every string of threshold length
has an anchor, its piece with the smallest hash, and equal strings have it at the same place;
so the first pass has one row per anchor, with all suffixes whose strings share it. A cell
knows its core, the text that all its strings share, and its hull, all they cover. A core met
once rules all of them out; a hull met twice proves all of them repeated. What is left is cut
into narrower cells, in the end single suffixes, whose core and hull are the whole string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.llm.tables import stored
from feedroute.operators.joins import join_bounded

DEPTH = 200
# Suffixes in a cell of the passes after the first.
WIDTHS = (12, 1)
# Bytes of a text, or of several short stretches, that are hashed together.
PIECE = 1 << 20
# A text is known by two checksums of it.
TEXT = ["hash", "check"]
CELL = "hash long, check int, place long, core long, hull long"


def packed(anchor: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A cell's place in one number: its anchor and how far before it the suffixes start."""
    return anchor << 32 | anchor - first << 16 | anchor - last


def unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    anchor = place >> 32
    return anchor, anchor - (place >> 16 & 0xFFFF), anchor - (place & 0xFFFF)


@lru_cache(1)
def hash_tables() -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Two random numbers for each byte value; powers of an odd factor and of its inverse."""
    factor, size = 0x9E3779B97F4A7C15, PIECE + (1 << 17)
    bytes_ = np.random.default_rng(12).integers(0, 1 << 64, (2, 256), np.uint64, endpoint=False)
    powers = []
    for f in (factor, pow(factor, -1, 1 << 64)):
        row = np.full(size, f, np.uint64)
        row[0] = 1
        powers.append(np.multiply.accumulate(row))
    return list(bytes_), *powers


class Hashes:
    """Two independent 64-bit hashes of any stretch of some bytes, in constant time each."""

    def __init__(self, data: np.ndarray):
        tables, powers, self.inverse = hash_tables()
        self.sums = []
        for table in tables:
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(table[data] * powers[: len(data)], out=sums[1:])
            self.sums.append(sums)

    def of(self, kind: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        sums = self.sums[kind]
        return (sums[end] - sums[start]) * self.inverse[start]


def cell_keys(hashes: Hashes, core: tuple[np.ndarray, np.ndarray], hull: tuple[np.ndarray, np.ndarray], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the cores and hulls. Equal hulls also lie alike around their anchors."""
    around = (place & 0xFFFFFFFF).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return hashes.of(0, *core).view(np.int64), (hashes.of(1, *hull) ^ around).view(np.int64)


def anchors(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(place, core, hull)`` of the first pass: for each anchor of the text, the suffixes whose
    ``depth`` bytes have it. The core is the anchor itself, a third of the depth."""
    size = depth // 3
    window, starts = depth - size + 1, len(data) - depth + 1
    hashes, at = Hashes(data), np.arange(len(data) - size + 1)
    mixed = hashes.of(0, at, at + size)
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    # the smallest hash, the last of equal ones, within every window of places
    low = np.uint64((1 << 22) - 1)
    key = np.full(-(-len(at) // window) * window, ~np.uint64(0))
    key[: len(at)] = mixed & ~low | low - at.astype(np.uint64)
    rows = key.reshape(-1, window)
    up_to = np.minimum.accumulate(rows, 1).ravel()
    on_from = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    chosen = (low - (np.minimum(on_from[:starts], up_to[window - 1 : window - 1 + starts]) & low)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    last, anchor = np.r_[first[1:], starts] - 1, chosen[first]
    place = packed(anchor, first, last)
    return place, *cell_keys(hashes, (anchor, anchor + size), (first, last + depth), place)


def first_cells(texts: DataFrame, depth: int) -> DataFrame:
    """The cells of the first pass over texts ``(hash, check, text)``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, row = [], []
            for k, text in enumerate(batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for at in range(0, len(data) - depth + 1, PIECE):
                    place, core, hull = anchors(data[at : at + PIECE + depth - 1], depth)
                    found.append((place + (at << 32), core, hull))
                    row.append(np.full(len(place), k))
            if found:
                own = batch.select([0, 1]).take(pa.array(np.concatenate(row)))
                columns = [pa.array(np.concatenate(x)) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), *columns], [*TEXT, "place", "core", "hull"])

    return texts.mapInArrow(cut, CELL)


def narrower(data: np.ndarray, base: np.ndarray, place: np.ndarray, depth: int, width: int) -> tuple[np.ndarray, ...]:
    """Cells cut to ``width`` suffixes: ``(row, place, core, hull)``. The strings of cell ``k``
    stand in ``data``, its first suffix at ``base[k]``."""
    anchor, first, last = unpacked(place)
    nearest, parts = (anchor - last) // width, (anchor - first) // width - (anchor - last) // width + 1
    row = np.repeat(np.arange(len(place)), parts)
    # suffixes from near to far (at most) before the anchor, counted alike in every text
    near = (nearest[row] + np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * width
    anchor, first, last = anchor[row], first[row], last[row]
    start, end = np.maximum(anchor - near - width + 1, first), np.minimum(anchor - near, last)
    place, shift = packed(anchor, start, end), base[row] - first
    core = anchor - near + shift
    return row, place, *cell_keys(Hashes(data), (core, core - width + 1 + depth), (start + shift, end + shift + depth), place)


def next_cells(texts: DataFrame, cells: DataFrame, depth: int, width: int) -> DataFrame:
    """The cells ``(hash, check, place)`` cut to ``width`` suffixes."""
    own = join_bounded(texts, cells.select(*TEXT).distinct(), TEXT, "left_semi")
    own = own.groupBy(*TEXT).agg(F.first("text").alias("text"))  # copies of a text meet before they are shuffled
    own = own.join(cells.groupBy(*TEXT).agg(F.collect_list("place").alias("places")), TEXT)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, places, pieces, size = [], [], [], 0
            for k, (text, own) in enumerate(zip(batch.column(2), batch.column(3))):
                data = text.as_buffer()
                for place, first, last in zip(p := own.values.to_numpy(), *(x.tolist() for x in unpacked(p)[1:])):
                    row.append(k)
                    places.append(place)
                    pieces.append(data[first : last + depth])
                    size += last + depth - first
                    if size >= PIECE:
                        yield made(batch, row, places, pieces)
                        row, places, pieces, size = [], [], [], 0
            if row:
                yield made(batch, row, places, pieces)

    def made(batch: pa.RecordBatch, row: list[int], places: list[int], pieces: list[pa.Buffer]) -> pa.RecordBatch:
        ends = np.cumsum([len(p) for p in pieces])
        base = np.r_[0, ends[:-1]]
        of, *columns = narrower(np.frombuffer(b"".join(pieces), np.uint8), base, np.array(places), depth, width)
        own = batch.select([0, 1]).take(pa.array(np.array(row)[of]))
        return pa.RecordBatch.from_arrays([own.column(0), own.column(1), *map(pa.array, columns)], [*TEXT, "place", "core", "hull"])

    return own.select(*TEXT, "text", "places").mapInArrow(cut, CELL)


def marked(cells: DataFrame, marks: DataFrame, on: list[str]) -> DataFrame:
    """The cells that have a mark ``(*on, n, mark)``, with it; ``n`` is the cells that a mark is for.

    Marks for more than a thousandth of these cells, so under a thousand marks, are sent to all
    tasks. Their cells are dealt out evenly instead of by their keys.
    """
    total = marks.agg(F.sum("n")).first()[0] or 0
    many = F.col("n") * 1000 > total
    common = cells.join(F.broadcast(marks.where(many).select(*on, F.col("mark").alias("common"))), on, "left")
    dealt = common.withColumn("deal", F.when(F.col("common").isNull(), F.col(on[0])).otherwise(F.xxhash64(*TEXT, "place")))
    rest = marks.where(~many).select(F.col(on[0]).alias("deal"), *on[1:], "mark")
    met = dealt.join(rest, ["deal", *on[1:]], "left").withColumn("mark", F.coalesce("common", "mark"))
    return met.where("mark is not null").select(*cells.columns, "mark")


def one_pass(cells: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The cells whose suffixes are all repeated, and one of each of those still open."""
    cores = cells.groupBy("core").agg(F.count("*").alias("n"), (F.min("hull") == F.max("hull")).alias("mark")).where("n > 1")
    met = stored(marked(cells, stored(cores, f"{name}-cores"), ["core"]), name)
    mixed = met.where("not mark").drop("mark")
    hulls = mixed.groupBy("core", "hull").agg(F.count("*").alias("n"), F.min(F.struct(*TEXT, "place")).alias("cell"))
    hulls = stored(hulls, f"{name}-open")
    twice = marked(mixed, hulls.where("n > 1").withColumn("mark", F.lit(True)), ["core", "hull"])
    return met.where("mark").select(*TEXT, "place").union(twice.select(*TEXT, "place")), hulls.select("cell.*")


def removed_runs(cells: DataFrame, depth: int) -> DataFrame:
    """``(hash, check, starts, ends)``: the bytes that the cells' strings cover in each text."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for places in batch.column(2):
                _, first, last = unpacked(places.values.to_numpy())
                order = np.argsort(first, kind="stable")
                first, end = first[order], np.maximum.accumulate(last[order] + depth)
                new = np.flatnonzero(first[1:] > end[:-1])
                starts.append(first[np.r_[0, new + 1]])
                ends.append(end[np.r_[new, len(end) - 1]])
            columns = [pa.array(x, pa.list_(pa.int64())) for x in (starts, ends)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], [*TEXT, "starts", "ends"])

    places = cells.distinct().groupBy(*TEXT).agg(F.collect_list("place").alias("places"))
    return places.mapInArrow(merge, "hash long, check int, starts array<long>, ends array<long>")


def without_repeated_bytes(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs`` (``doc_id``, ``text``).

    Each byte goes that lies in a string of ``depth`` UTF-8 bytes which also starts anywhere
    else, in another document or the same; ``kept`` holds the others. So of several copies
    none stays. Spans are runs of removed bytes.

    A null text counts as empty. Rows count each for itself, also if they repeat an id or have
    none. Texts shorter than ``depth`` stay whole. Other columns are ignored. ``depth`` is
    from 3 to 65,000.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    rows = rows.select("doc_id", F.xxhash64("text").alias("hash"), (F.crc32("text") - (1 << 31)).cast("int").alias("check"), "text")
    texts = rows.where(F.octet_length("text") >= depth).select(*TEXT, "text")
    cells, repeated = first_cells(texts, depth), []
    for number, width in enumerate(WIDTHS):
        found, left = one_pass(cells, f"repeats-{number}")
        repeated.append(found)
        cells = stored(next_cells(texts, left, depth, width), f"repeats-cells-{number}")
    repeated.append(one_pass(cells, "repeats-last")[0])
    runs = stored(removed_runs(reduce(DataFrame.union, repeated), depth), "repeats-runs")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, starts, ends in zip(*(batch.column(k) for k in (1, 2, 3))):
                data, edges = text.as_py(), [0, *np.c_[starts.values.to_numpy(), ends.values.to_numpy()].ravel().tolist(), None]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes = pa.array([len(t.as_buffer()) for t in batch.column(1)], pa.int64())
            spans = batch.column(2).value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, spans, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_spans", "kept"])

    # a text that goes as a whole, as copies do, needn't meet its runs
    short = runs.select(*TEXT, F.when((F.size("starts") == 1) & (F.col("starts")[0] == 0), F.col("ends")[0]).otherwise(-1).alias("end"))
    marked = join_bounded(rows, short, TEXT, "left").withColumn("n_bytes", F.octet_length("text").cast("long"))
    whole = F.col("end") == F.col("n_bytes")
    plain = marked.where(F.col("end").isNull() | whole).select(
        "doc_id", "n_bytes", F.when(whole, 1).otherwise(0).cast("long").alias("n_spans"),
        F.when(whole, F.lit(b"")).otherwise(F.col("text")).alias("kept"),
    )
    cut = marked.where(~whole).join(runs, TEXT).select("doc_id", "text", "starts", "ends")
    done = plain.unionByName(cut.mapInArrow(keep, "doc_id long, n_bytes long, n_spans long, kept binary"))
    return done.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", "kept")
