"""Token ids in length-delimited binary files with checksums and an offset index.

A file starts with ``TOKREC`` and the bytes of an id (2 or 4, unsigned 16-bit). Each record is

    length of the payload   unsigned 64-bit
    its masked checksum     unsigned 32-bit
    payload                 whether there is a document id (1 byte), the id (signed
                            64-bit), then the token ids
    its masked checksum     unsigned 32-bit

all little-endian. A checksum is the CRC-32, rotated right by 15 bits and moved by a
constant, so that checksums of data that hold checksums stay sound. The index beside the
file (``.idx``) holds each record's offset as an unsigned 64-bit number.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedroute.llm.tokens import encoder

MAGIC = b"TOKREC"
BATCH_BYTES = 8 << 20


def masked(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record; ``ids`` are unsigned 32-bit."""
    packed = ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()
    payload = struct.pack("<?q", doc_id is not None, doc_id or 0) + packed
    length = struct.pack("<Q", len(payload))
    return length + masked(length) + payload + masked(payload)


def records(source, width: int) -> Iterator[tuple[int | None, bytes]]:
    """Document id and ids (unsigned 32-bit) of the records from the source's position on."""
    while head := source.read(12):
        if len(head) < 12 or masked(head[:8]) != head[8:]:
            raise ValueError("damaged record length")
        payload, check = source.read(struct.unpack("<Q", head[:8])[0]), source.read(4)
        if masked(payload) != check:
            raise ValueError("damaged record")
        known, doc_id = struct.unpack_from("<?q", payload)
        ids = payload[9:]
        yield doc_id if known else None, ids if width == 4 else np.frombuffer(ids, "<u2").astype("<u4").tobytes()


def opened(path: str):
    """File system and path within it; any URI that Arrow knows, or a plain local path."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id`` and write records in ascending order of the id.

    ``folder`` must be shared by all executors. Returns one row per file: ``path``,
    ``start`` (ids in the files before it), ``records`` and ``tokens``. A null text counts
    as empty; rows with a null id come first; rows that share an id are ordered by text. A task that runs again writes the same file
    again and puts it in place in one step. Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end, width = struct.pack("<I", end_id), 2 if max(end_id, encode.tokenizer.get_vocab_size()) <= 1 << 16 else 4
        task = TaskContext.get()
        store, root = opened(folder)
        store.create_dir(root, recursive=True)
        name = f"{root}/part-{task.partitionId():06d}"
        own = f"{root}/.part-{task.partitionId():06d}-{task.taskAttemptId()}"
        offsets, at, tokens = [], 8, 0
        with store.open_output_stream(own) as out:
            out.write(MAGIC + struct.pack("<H", width))
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encode(t.as_py() for t in batch.column(1))):
                    ids += end
                    made = frame(doc_id, ids, width)
                    out.write(made)
                    offsets.append(at)
                    at, tokens = at + len(made), tokens + len(ids) // 4
        with store.open_output_stream(own + ".idx") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        store.move(own + ".idx", name + ".idx")
        store.move(own, name + ".rec")
        yield pa.RecordBatch.from_pydict(
            {"part": [task.partitionId()], "records": [len(offsets)], "tokens": [tokens]}
        )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # one row per file, as a driver lists the files of any table
    made = sorted(ordered.mapInArrow(write, "part long, records long, tokens long").collect())
    starts = np.cumsum([0, *(r.tokens for r in made)])
    return docs.sparkSession.createDataFrame(
        [(f"{folder}/part-{r.part:06d}.rec", int(at), r.records, r.tokens) for r, at in zip(made, starts)],
        "path string, start long, records long, tokens long",
    )


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every record of the listed files.

    ``start`` counts the ids before the record over all files; ``ids`` are unsigned 32-bit.
    A record that fails its checksum raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["doc_id", "start", "n_tokens", "ids"],
        )
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = opened(path)
                with store.open_input_stream(name, buffer_size=1 << 20) as source:
                    head, rows, held = source.read(8), [], 0
                    if head[:6] != MAGIC:
                        raise ValueError(f"not a token file: {path}")
                    for doc_id, ids in records(source, struct.unpack("<H", head[6:])[0]):
                        rows.append((doc_id, start, len(ids) // 4, ids))
                        start, held = start + len(ids) // 4, held + len(ids)
                        if held > BATCH_BYTES:
                            yield made(rows)
                            rows, held = [], 0
                    if rows:
                        yield made(rows)

    listed = files.select("path", "start")
    return listed.repartition(max(1, listed.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
