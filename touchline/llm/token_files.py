"""Token ids in compressed, seekable binary files.

Ids are stored in blocks by patched frame of reference: a block keeps its minimum, the differences
to it packed at a width that fits most of them, and the few larger differences whole in an exception
list. A file ends with the start of every block and an index of its documents, so a reader can fetch
any document without decoding what lies before it.

File layout (little-endian)::

    blocks      minimum u32, width u8, exceptions u16, packed differences,
                exception places u16 each, exception differences u32 each
    starts      u64 per block
    documents   doc_id i64, ids before it in the file u64, number of ids u64 each
    footer      blocks u64, documents u64, ids u64, format mark 8 bytes
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tokens import TEXTS_AT_ONCE, encoder

MARK = b"TLPFOR01"
BLOCK = 1024
#: Share of a block's differences that the packed width must fit.
FITTING = 0.9
HEAD = struct.Struct("<IBH")
FOOTER = struct.Struct("<QQQ8s")
DOCUMENT = np.dtype([("doc_id", "<i8"), ("start", "<u8"), ("ids", "<u8")])
#: Stands for a null doc_id.
NO_ID = -(1 << 63)
#: Blocks encoded or decoded at once.
BLOCKS_AT_ONCE = 512


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Encode ids (unsigned 32-bit) as blocks of ``BLOCK``; the last may be shorter."""
    full = len(ids) // BLOCK * BLOCK
    packed = _pack_equal(ids[:full].reshape(-1, BLOCK)) if full else []
    return packed + (_pack_equal(ids[full:].reshape(1, -1)) if full < len(ids) else [])


def _pack_equal(blocks: np.ndarray) -> list[bytes]:
    lowest = blocks.min(axis=1)
    over = blocks - lowest[:, None]
    place = max(0, int(np.ceil(FITTING * blocks.shape[1])) - 1)
    fitting = np.partition(over, place, axis=1)[:, place]
    widths = np.array([int(value).bit_length() for value in fitting])
    packed: dict[int, bytes] = {}
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        if width:
            used = (int(width) + 7) // 8  # bytes of each difference that hold packed bits
            own = np.ascontiguousarray(over[rows], "<u4").view(np.uint8).reshape(len(rows), -1, 4)[:, :, :used].reshape(len(rows), -1)
            if width % 8:
                bits = np.unpackbits(own, axis=1, bitorder="little").reshape(len(rows), -1, 8 * used)[:, :, :width]
                own = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
            data = own
        else:
            data = np.empty((len(rows), 0), np.uint8)
        packed.update(zip(rows.tolist(), map(bytes, data), strict=True))
    out = []
    for row, width in enumerate(widths.tolist()):
        places = np.flatnonzero(over[row] >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
        out.append(HEAD.pack(int(lowest[row]), width, len(places)) + packed[row]
                   + places.astype("<u2").tobytes() + over[row, places].astype("<u4").tobytes())
    return out


@lru_cache(maxsize=33)
def _places(width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each difference of a full block packed at ``width``: its first byte and the bits before it in that byte."""
    bits = np.arange(BLOCK, dtype=np.int64) * width
    return bits // 8, (bits % 8).astype(np.uint64)


def unpack_block(data: bytes, start: int, length: int) -> np.ndarray:
    """The ``length`` ids of the block that starts at byte ``start``."""
    lowest, width, exceptions = HEAD.unpack_from(data, start)
    start += HEAD.size
    size = (length * width + 7) // 8
    if width:
        first, before = _places(width)
        # eight bytes from every byte on hold any difference that begins in it
        eight = np.ndarray(size, "<u8", data[start:start + size] + bytes(8), strides=(1,))
        over = (eight[first[:length]] >> before[:length] & np.uint64((1 << width) - 1)).astype(np.uint32)
    else:
        over = np.zeros(length, np.uint32)
    if exceptions:
        places = np.frombuffer(data, "<u2", exceptions, start + size)
        over[places] = np.frombuffer(data, "<u4", exceptions, start + size + 2 * exceptions)
    return over + np.uint32(lowest)


class TokenFileWriter:
    """Appends documents' ids to one file."""

    def __init__(self, stream):
        self.stream, self.at = stream, 0
        self.starts: list[int] = []
        self.documents: list[tuple[int, int, int]] = []
        self.waiting: list[bytes] = []
        self.waiting_bytes = self.total = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((NO_ID if doc_id is None else doc_id, self.total, len(ids) // 4))
        self.total += len(ids) // 4
        self.waiting.append(ids)
        self.waiting_bytes += len(ids)
        if self.waiting_bytes >= 4 * BLOCK * BLOCKS_AT_ONCE:
            self._flush(self.waiting_bytes // (4 * BLOCK) * BLOCK)

    def _flush(self, ids: int) -> None:
        data = np.frombuffer(b"".join(self.waiting), "<u4")
        for first in range(0, ids, BLOCK * BLOCKS_AT_ONCE):
            for block in pack_blocks(data[first:min(ids, first + BLOCK * BLOCKS_AT_ONCE)]):
                self.starts.append(self.at)
                self.at += len(block)
                self.stream.write(block)
        self.waiting = [data[ids:].tobytes()]
        self.waiting_bytes = len(self.waiting[0])

    def close(self) -> None:
        self._flush(self.waiting_bytes // 4)
        self.stream.write(np.array(self.starts, "<u8").tobytes())
        self.stream.write(np.array(self.documents, DOCUMENT).tobytes())
        self.stream.write(FOOTER.pack(len(self.starts), len(self.documents), self.total, MARK))
        self.stream.close()


def read_documents(file) -> Iterator[tuple[int | None, int, bytes]]:
    """``(doc_id, ids before it in the file, ids)`` of every document; ``file`` is a seekable binary file."""
    size = file.seek(0, 2)
    file.seek(size - FOOTER.size)
    n_blocks, n_documents, total, mark = FOOTER.unpack(file.read(FOOTER.size))
    if mark != MARK:
        raise ValueError("not a token file")
    index = size - FOOTER.size - 8 * n_blocks - DOCUMENT.itemsize * n_documents
    file.seek(index)
    starts = np.append(np.frombuffer(file.read(8 * n_blocks), "<u8").astype(np.int64), index)
    documents = np.frombuffer(file.read(DOCUMENT.itemsize * n_documents), DOCUMENT)
    held, first, block = np.empty(0, np.uint32), 0, 0  # decoded ids that are still needed, from which on, next block
    for doc_id, start, ids in documents.tolist():
        parts = [held[start - first:]]
        have = len(parts[0])
        while have < ids:
            until = min(n_blocks, block + BLOCKS_AT_ONCE)
            file.seek(int(starts[block]))
            data = file.read(int(starts[until] - starts[block]))
            for k in range(block, until):
                parts.append(unpack_block(data, int(starts[k] - starts[block]), min(BLOCK, total - k * BLOCK)))
                have += len(parts[-1])
            block = until
        held, first = np.concatenate(parts) if len(parts) > 1 else parts[0], start
        yield None if doc_id == NO_ID else doc_id, start, held[:ids].astype("<u4").tobytes()


def _open(path: str, mode: str):
    """A stream on any store that Arrow can reach (local or mounted folders, HDFS, object stores)."""
    from pyarrow.fs import FileSystem

    local = re.match("(?:file:)?/+", path)
    files, inner = FileSystem.from_uri(f"file:///{path[local.end():]}" if local else path)
    if mode == "r":
        return files.open_input_file(inner)
    files.create_dir(inner.rpartition("/")[0], recursive=True)
    return files.open_output_stream(inner)


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode whole texts and write their ids, in ascending ``doc_id`` order, to files in ``folder``.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. ``end_id`` ends
    each document, so null and empty texts hold it alone. Documents without an id come first; rows
    that share an id are written one after another. ``folder`` must be reachable by every executor.

    Returns the list of files: ``file``, ``start`` (ids in the files before it) and ``n_ids``. It is
    stored in ``folder`` as well. A task that is run again writes a new file, and only the files on
    the list belong to the data.
    """
    spark = documents.sparkSession
    folder = folder.rstrip("/")
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, writer, path = encoder(tokenizer_file), TaskContext.get().partitionId(), None, ""
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(first, TEXTS_AT_ONCE)
                if writer is None:
                    path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.ids"
                    writer = TokenFileWriter(_open(path, "w"))
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), words.encode(rows["text"]), strict=True):
                    writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([path]), pa.array([writer.total], pa.int64())], ["part", "file", "n_ids"])
        pa.default_memory_pool().release_unused()

    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    written = f"{folder}/written"
    ordered.mapInArrow(write, "part int, file string, n_ids long").write.parquet(written)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = f"{folder}/files"
    spark.read.parquet(written).select(
        "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids").write.parquet(files)
    return spark.read.parquet(files)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in a folder of token files: ``doc_id``, ``start`` (ids of all documents before it)
    and ``ids`` (little-endian unsigned 32-bit, with the end id)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["file"], batch["start"], strict=True):
                rows, size = [], 0
                with _open(path, "r") as file:
                    for doc_id, before, ids in read_documents(file):
                        rows.append((doc_id, start + before, ids))
                        size += len(ids)
                        if size > 1 << 24:
                            yield _rows(rows)
                            rows, size = [], 0
                yield _rows(rows)

    files = spark.read.parquet(f"{folder.rstrip('/')}/files")
    return (files.repartition(max(1, files.count()), "file")
            .mapInPandas(read, "doc_id long, start long, ids binary"))


def _rows(rows: list[tuple[int | None, int, bytes]]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["doc_id", "start", "ids"])
    return frame.astype({"doc_id": "Int64"})
