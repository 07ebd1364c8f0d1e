"""Hard negatives: rows of other labels that score nearly as high with an anchor as its positives.

Vectors are rounded to integers, so scores are exact. All rows lie in Parquet blocks, by label
and then along a Hilbert curve, which keeps near vectors together; a zone map has each block's
least and largest value per dimension. From these, interval arithmetic gives the lowest and
highest score that an anchor can have in a block. Anchors travel in packs, each to the
blocks in which the scores it looks for are possible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedroute.llm.tables import stored

# Rows of a block, anchors of a pack, zones that a pack is compared with at once.
BLOCK, PACK, ZONES = 1024, 256, 1024
# Bits of each dimension along the curve, and bytes kept of a place on it.
CURVE_BITS, CURVE_BYTES = 4, 32
# Rounded components beyond this count as this, so that scores fit 64 bits.
LARGEST = 1 << 26
NOTHING = -(1 << 62)

ROWS = "ids binary, labels binary, vectors binary"


def curve_places(cells: np.ndarray) -> list[bytes]:
    """Places on the Hilbert curve of points whose coordinates have CURVE_BITS bits.

    From the highest bit on, each coordinate turns or mirrors the part of the cube in which
    the curve goes on; the Gray code of the bits that remain is the place.
    """
    x, dims = cells.T.astype(np.int64).copy(), cells.shape[1]
    for bit in (1 << k for k in range(CURVE_BITS - 1, 0, -1)):
        for d in range(dims):
            on = (x[d] & bit) > 0
            swap = np.where(on, 0, (x[0] ^ x[d]) & (bit - 1))
            x[0] ^= np.where(on, bit - 1, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for bit in (1 << k for k in range(CURVE_BITS - 1, 0, -1)):
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= turn
    bits = np.stack([x >> k & 1 for k in range(CURVE_BITS - 1, -1, -1)]).reshape(CURVE_BITS * dims, -1).T
    return [row.tobytes() for row in np.packbits(bits.astype(np.uint8), axis=1)[:, :CURVE_BYTES]]


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def vectors_of(row: dict, dims: int, name: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors (as doubles, which hold all scores exactly, or as integers)."""
    ids, labels = (np.frombuffer(row[name + c], np.int64) for c in ("ids", "labels"))
    vectors = np.frombuffer(row[name + "vectors"], np.int32).reshape(len(ids), dims)
    return ids, labels, vectors


class Mining:
    """Blocks, zone maps and packs of anchors over rounded vectors of one length."""

    def __init__(self, dims: int, largest: int, positives: int, negatives: int, share: int, block: int):
        self.dims, self.largest, self.block = dims, largest, block
        self.positives, self.negatives, self.share = positives, negatives, share
        self.number = np.float64 if dims * largest * largest < 1 << 52 else np.int64

    def add_places(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A place on the curve for each row (last column: vector)."""
        for batch in batches:
            if len(batch):
                x = batch.column(3).flatten().to_numpy().reshape(len(batch), self.dims)
                cells = (x.astype(np.int64) + self.largest) * ((1 << CURVE_BITS) - 1) // (2 * self.largest)
                yield batch.append_column("place", pa.array(curve_places(cells), pa.binary()))

    def add_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Successive rows packed in blocks, each with its zone."""
        schema = pa.schema([("block", pa.int64()), ("labels_from", pa.int64()), ("labels_to", pa.int64()), ("low", pa.binary()),
                            ("high", pa.binary()), *((c, pa.binary()) for c in ("anchors", "ids", "labels", "vectors"))])
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), self.block):
                part = batch.slice(at, self.block)
                ids, labels = (part.column(k).to_numpy() for k in (0, 1))
                x = part.column(3).flatten().to_numpy().reshape(len(part), self.dims)
                anchors = np.flatnonzero(part.column(2).to_numpy(zero_copy_only=False))
                made = [number, int(labels.min()), int(labels.max()), *(v.astype(np.int32).tobytes() for v in (x.min(0), x.max(0), anchors))]
                yield record_batch([(*made, ids.tobytes(), labels.tobytes(), x.astype(np.int32).tobytes())], schema)
                number += 1

    def add_packs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks' anchors in packs, each anchor with its own row's block and place and the
        least score that a positive needs, by the rows of its own block."""
        schema = pa.schema([("pack", pa.int64()), *((c, pa.binary()) for c in ("ids", "labels", "vectors", "own", "reach"))])
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def pack() -> pa.RecordBatch:
            return record_batch([(number, *(np.concatenate(x).tobytes() for x in zip(*held)))], schema)

        for batch in batches:
            for row in batch.to_pylist():
                at = np.frombuffer(row["anchors"], np.int32)
                ids, labels, x = vectors_of(row, self.dims)
                for part in (at[k : k + PACK] for k in range(0, len(at), PACK)):
                    scores = self.scores(x[part], x)
                    scores[(labels != labels[part][:, None]) | (np.arange(len(ids)) == part[:, None])] = NOTHING
                    scores = np.sort(np.pad(scores, ((0, 0), (self.positives, 0)), constant_values=NOTHING), axis=1)
                    own = np.stack([np.full(len(part), row["block"]), part], axis=1)
                    if size + len(part) > PACK:
                        yield pack()
                        number, held, size = number + 1, [], 0
                    held.append((ids[part], labels[part], x[part], own, scores[:, -self.positives]))
                    size += len(part)
        if held:
            yield pack()

    def scores(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(self.number) @ b.astype(self.number).T).astype(np.int64)

    def choose(self, wanted: Callable) -> Callable:
        """For packs beside groups of zones: the blocks that each pack must read, and for which of its anchors."""
        schema = pa.schema([("pack", pa.int64()), ("block", pa.int64()), ("members", pa.binary())])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    _, labels, x = vectors_of(row, self.dims)
                    zones = row["zones"]
                    low, high = (np.frombuffer(b"".join(z[c] for z in zones), np.int32).reshape(-1, self.dims) for c in ("low", "high"))
                    above, below = np.maximum(x, 0), np.minimum(x, 0)
                    most = self.scores(above, high) + self.scores(below, low)
                    least = self.scores(above, low) + self.scores(below, high)
                    starts, ends = (np.array([z[c] for z in zones]) for c in ("labels_from", "labels_to"))
                    need = wanted(row, labels[:, None], least, most, starts, ends)
                    made = [(row["pack"], zones[k]["block"], np.flatnonzero(need[:, k]).astype(np.int32).tobytes()) for k in np.flatnonzero(need.any(0))]
                    if made:
                        yield record_batch(made, schema)

        return run

    def may_hold_positives(self, row: dict, labels, least, most, starts, ends) -> np.ndarray:
        return (most >= np.frombuffer(row["reach"], np.int64)[:, None]) & (starts <= labels) & (labels <= ends)

    def may_hold_negatives(self, row: dict, labels, least, most, starts, ends) -> np.ndarray:
        need = np.zeros(most.shape, bool)
        for top in np.frombuffer(row["positive_scores"], np.int64).reshape(-1, self.positives).T[:, :, None]:
            need |= (top != NOTHING) & (100 * most >= self.share * top) & (least <= top)
        return need & ((starts != labels) | (ends != labels))

    def best(self, fits: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of the ``most`` highest scores of each row that fit, ties by id."""
        row, column = np.nonzero(fits)
        order = np.lexsort((ids[column], -scores[row, column], row))
        row, column = row[order], column[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < most
        return row[first], column[first]

    def read(self, positives: bool) -> Callable:
        """For packs beside blocks: the best positives, or negatives of each positive, in the block."""
        names = ["pack", "member", "anchor_id", "positive", "positive_id", "positive_score", "id", "score"]
        schema = pa.schema([(n, pa.int64()) for n in names])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    members = np.frombuffer(row["members"], np.int32)
                    anchor, label, x = (v[members] for v in vectors_of(row, self.dims))
                    ids, labels, vectors = vectors_of(row, self.dims, "block_")
                    scores, same = self.scores(x, vectors), labels == label[:, None]
                    if positives:
                        own = np.frombuffer(row["own"], np.int64).reshape(-1, 2)[members]
                        same &= ~((own[:, :1] == row["block"]) & (own[:, 1:] == np.arange(len(ids))))
                        fits = same & (scores >= np.frombuffer(row["reach"], np.int64)[members][:, None])
                        tops = [(0, np.zeros_like(anchor), np.zeros_like(anchor), fits, self.positives)]
                    else:
                        by_place = lambda c: np.frombuffer(row[c], np.int64).reshape(-1, self.positives)[members].T
                        tops = [
                            (k, i, top, ~same & (top != NOTHING)[:, None] & (100 * scores >= self.share * top[:, None]) & (scores <= top[:, None]), self.negatives)
                            for k, (i, top) in enumerate(zip(by_place("positive_ids"), by_place("positive_scores")))
                        ]
                    for k, positive, top, fits, most in tops:
                        at, column = self.best(fits, scores, ids, most)
                        made = [np.full(len(at), row["pack"]), members[at], anchor[at], np.full(len(at), k), positive[at], top[at], ids[column], scores[at, column]]
                        yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in made], schema=schema)

        return run

    def add_positives(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packs with their anchors' positives side by side instead of in a list."""
        for batch in batches:
            ids, scores = [], []
            for own, found in zip(batch.column("ids"), batch.column("found")):
                at = np.full((2, len(own.as_buffer()) // 8, self.positives), NOTHING)
                member, place, id_, score = (f.to_numpy() for f in found.values.flatten())
                at[:, member, place - 1] = id_, score
                ids.append(at[0].tobytes())
                scores.append(at[1].tobytes())
            yield batch.drop_columns(["found"]).append_column("positive_ids", pa.array(ids, pa.binary())).append_column(
                "positive_scores", pa.array(scores, pa.binary()))


READ = "pack long, member long, anchor_id long, positive long, positive_id long, positive_score long, id long, score long"


def hard_negatives(
    vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 5, share: int = 80,
    block: int = BLOCK,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows
    of ``vectors`` (``vec_id``, ``embedding``, ``label``) for which ``anchors`` holds.

    Components become ``floor(scale * x)``; the score is the inner product. Higher scores come first, ties
    by smaller ``vec_id``. Each of an anchor's first ``positives`` other rows of its label gets up to
    ``negatives`` rows of other labels that score from ``share`` percent of its score up to all of it.

    Rows take no part if their id, label or vector is null or a component is null, NaN or
    infinite. Rows that repeat an id or a whole row count each for itself. A shorter vector
    counts as followed by zeros. Other columns are ignored. ``block`` is the rows of a block at most.
    """
    spark = vectors.sparkSession
    usable = F.expr(
        "vec_id is not null and label is not null and embedding is not null "
        "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rounded = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col("embedding").cast("array<double>").alias("embedding"),
    ).where(usable).withColumn("vector", rounded).drop("embedding")
    shape = rows.agg(
        F.max(F.size("vector")).alias("dims"), F.max(F.expr("aggregate(vector, 0, (m, x) -> greatest(m, abs(x)))")).alias("largest")
    ).first()
    dims = max(shape.dims or 0, 1)
    mining = Mining(dims, max(shape.largest or 0, 1), positives, negatives, share, block)
    padded = F.concat("vector", F.array_repeat(F.lit(0), F.lit(dims) - F.size("vector")))
    placed = rows.withColumn("vector", padded).mapInArrow(mining.add_places, "vec_id long, label long, anchor boolean, vector array<int>, place binary")
    order = ["label", "place", "vec_id"]
    blocks = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        mining.add_blocks, f"block long, labels_from long, labels_to long, low binary, high binary, anchors binary, {ROWS}"
    ), "negatives-blocks")
    packs = stored(blocks.where(F.octet_length("anchors") > 0).mapInArrow(mining.add_packs, f"pack long, {ROWS}, own binary, reach binary"), "negatives-packs")
    groups = max(-(-blocks.count() // ZONES), 1)
    zones = blocks.select("block", "labels_from", "labels_to", "low", "high").groupBy(F.pmod(F.xxhash64("block"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.struct("block", "labels_from", "labels_to", "low", "high")).alias("zones")
    )

    def read(packs: DataFrame, wanted: Callable, find_positives: bool) -> DataFrame:
        beside = packs.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>"))).join(zones, "group")
        chosen = beside.mapInArrow(mining.choose(wanted), "pack long, block long, members binary")
        met = chosen.join(packs, "pack").join(
            blocks.select("block", *(F.col(c).alias(f"block_{c}") for c in ("ids", "labels", "vectors"))), "block"
        )
        return met.mapInArrow(mining.read(find_positives), READ)

    def first(rows: DataFrame, most: int) -> DataFrame:
        by = Window.partitionBy("pack", "member", "positive").orderBy(F.desc("score"), "id")
        return rows.withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= most)

    found = first(read(packs, mining.may_hold_positives, True), positives)
    found = found.groupBy("pack").agg(F.collect_list(F.struct("member", F.col("rank").cast("long").alias("rank"), "id", "score")).alias("found"))
    packs = stored(packs.join(found, "pack").mapInArrow(
        mining.add_positives, f"pack long, {ROWS}, own binary, reach binary, positive_ids binary, positive_scores binary"
    ), "negatives-positives")
    return first(read(packs, mining.may_hold_negatives, False), negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
