"""Packing documents into training sequences by power-of-two decomposition.

A document's token ids are cut into full-length pieces and then into pieces whose lengths are the
binary digits of what is left. Each piece is one sequence, so no sequence crosses documents and none
needs padding. Pieces of equal length form a bucket; a trainer draws each batch from one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from touchline.llm.tokens import TEXTS_AT_ONCE, encoder


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths, longest first, whose sum is ``tokens``: full pieces, then one per binary digit of the rest."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(documents: DataFrame, tokenizer_file: str, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Every document's pieces, one row each.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts
    give one piece that holds the end id alone; repeated rows are packed once each. Columns:
    ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``doc_tokens`` (the
    document's ids with the end id), ``ids`` (little-endian unsigned 32-bit), ``sequence_id``
    (unique) and ``offset`` (place in the sequence, always 0). Write the result partitioned by
    ``length`` to store each bucket on its own.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest piece must be a power of two, not {longest}")
    end = end_id.to_bytes(4, "little")
    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
    types = [to_arrow_type(documents.schema["doc_id"].dataType), *[pa.int64()] * 3, pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, rows = batch.slice(first, TEXTS_AT_ONCE), []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), words.encode(part["text"]), strict=True):
                    ids += end
                    start, tokens = 0, len(ids) // 4
                    for length in piece_lengths(tokens, longest):
                        rows.append((doc_id, start, length, tokens, ids[4 * start:4 * (start + length)]))
                        start += length
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
        pa.default_memory_pool().release_unused()

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return (
        documents.select("doc_id", "text")
        .mapInArrow(cut, f"doc_id {doc_id}, start long, length long, doc_tokens long, ids binary")
        .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    )
