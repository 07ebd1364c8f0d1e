"""Tokenised documents packed into training sequences with a bounded number of open ones."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.llm.tokens import encoder

LENGTH = 4096
# Sequences that a partition keeps open at a time.
OPEN = 64
# A sequence with a smaller gap is closed with padding rather than topped up by a cut.
LEAST_PIECE = 16
BATCH_PIECES = 2000

Piece = tuple[int | None, int, int, bytes]  # document, start, tokens of the document, ids


def pack(docs: Iterator[tuple[int | None, bytes]], length: int = LENGTH, most_open: int = OPEN) -> Iterator[list[Piece]]:
    """Sequences of ``length`` ids at most from documents ``(id, unsigned 32-bit ids)``.

    Full lengths of a document are sequences of their own; the rest goes where it leaves the
    smallest gap. If it fits nowhere and no more may be opened, the fullest sequence is
    topped up with its head and leaves. At the end the emptiest fill up the fullest, and
    the one that remains is cut into powers of two, which need no padding.
    """
    open_: list[tuple[int, list[Piece]]] = []  # gap and pieces
    cut = lambda p, a, b: (p[0], p[1] + a, p[2], p[3][4 * a : 4 * b])
    size = lambda p: len(p[3]) // 4
    for doc_id, ids in docs:
        n = len(ids) // 4
        whole = (doc_id, 0, n, ids)
        for at in range(0, n - length + 1, length):
            yield [cut(whole, at, at + length)]
        rest = cut(whole, n - n % length, n)
        if not size(rest):
            continue
        fits = min((k for k, x in enumerate(open_) if x[0] >= size(rest)), key=lambda k: open_[k][0], default=None)
        if fits is not None:
            gap, pieces = open_.pop(fits)
            pieces.append(rest)
            if gap == size(rest):
                yield pieces
            else:
                open_.append((gap - size(rest), pieces))
            continue
        if len(open_) >= most_open:
            gap, pieces = open_.pop(min(range(len(open_)), key=lambda k: open_[k][0]))
            if gap >= LEAST_PIECE:
                pieces.append(cut(rest, 0, gap))
                rest = cut(rest, gap, size(rest))
            yield pieces
        open_.append((length - size(rest), [rest]))
    left = [p for _, pieces in sorted(open_, key=lambda x: x[0]) for p in pieces]
    total, made, room = sum(map(size, left)), [], 0
    sizes = [length] * (total // length) + [1 << k for k in reversed(range(length.bit_length())) if total % length >> k & 1]
    for p in left:
        while size(p):
            if not room:
                room = sizes.pop(0)
            taken = min(room, size(p))
            made.append(cut(p, 0, taken))
            p, room = cut(p, taken, size(p)), room - taken
            if not room:
                yield made
                made = []


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every text's ids and ``end_id`` in sequences, one row per piece: ``doc_id``,
    ``start`` (its document's ids before it), ``length``, ``ids`` (unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (ids before it in the sequence).

    A null text counts as empty and so is one end id. Rows are packed each for itself, also
    if they repeat an id or have none. Partitions are packed apart: no shuffle, and the
    memory of a task is bounded by its open sequences. Other columns are ignored.
    """
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), struct.pack("<I", end_id)
        texts = ((i, ids + end) for b in batches for i, ids in zip(b.column(0).to_pylist(), encode(t.as_py() for t in b.column(1))))
        sequence, rows = TaskContext.get().partitionId() << 40, []
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        made = lambda: pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
        for pieces in pack(texts, length):
            at = 0
            for doc_id, start, tokens, ids in pieces:
                rows.append((doc_id, start, len(ids) // 4, ids, tokens, sequence, at))
                at += len(ids) // 4
            sequence += 1
            if len(rows) >= BATCH_PIECES:
                yield made()
                rows = []
        if rows:
            yield made()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
