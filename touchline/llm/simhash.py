"""Near-duplicate documents by SimHash, found through Golay-code fuzzy hashing.

A fingerprint has 64 bits; documents link when their fingerprints differ in at most two. To find
the links without comparing all pairs, a fingerprint is cut into three segments. Two errors leave a
pair of neighbouring segments of which one is equal and the other differs in one bit at most. The
equal one is used as it is. The other is read as a received word of the binary Golay code: every word
lies within three bits of exactly one codeword, and a word's codeword is always among those of its
one-bit neighbours' surroundings, so a few codeword indices per segment meet every near word. Joined
on both parts, candidates are few; their distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import text_function
from touchline.llm.components import connected_components

#: The fuzzy keys meet all pairs up to this many differing bits.
MAX_DISTANCE = 2

#: Generator polynomial of the binary Golay code [23, 12, 7]: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011

#: First bit and number of bits of the three segments.
SEGMENTS = ((0, 21), (21, 21), (42, 22))

#: Keys shared by more fingerprints than this are not paired up but linked through common neighbours.
PAIRED = 24


def _bit_counts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits (highest first) is set in each run of hashes."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.add.reduceat(bits, starts, axis=0, dtype=np.int64)


def fingerprints(texts: list[str | None], shingle: int) -> np.ndarray:
    """The SimHash of each whole text as unsigned 64-bit integers.

    A-Z is lower-cased, words are runs between ASCII white space, and every run of ``shingle`` words,
    joined by spaces, counts as often as it occurs. Shorter texts are one shingle; texts without words
    (null and empty ones too) have fingerprint 0.
    """
    import xxhash

    out = np.zeros(len(texts), np.uint64)
    owners, sizes, hashes, held = [], [], [], 0

    def settle() -> None:
        nonlocal owners, sizes, hashes, held
        if owners:
            sizes_, starts = np.array(sizes), np.concatenate([[0], np.cumsum(sizes)[:-1]])
            counts = _bit_counts(np.concatenate(hashes), starts)
            bits = np.packbits(counts * 2 > sizes_[:, None], axis=1).view(">u8").ravel()
            out[owners] = bits
        owners, sizes, hashes, held = [], [], [], 0

    for i, text in enumerate(texts):
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            continue
        runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) > shingle \
            else [b" ".join(words)]
        own = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64)
        owners.append(i)
        sizes.append(len(own))
        hashes.append(own)
        held += len(own)
        if held > 100_000:
            settle()
    settle()
    return out


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """The SimHash of a text column as ``bigint`` (the 64 bits, signed)."""

    return text_function(lambda texts: fingerprints(texts, shingle).view(np.int64), "bigint", pa.int64())(text)


@lru_cache(maxsize=1)
def codeword_indices() -> np.ndarray:
    """For each of the 2^23 words, the index of the one codeword within three bits."""
    data = np.arange(1 << 12, dtype=np.uint32)
    codewords = data << 11
    for bit in range(22, 10, -1):
        codewords = np.where(codewords >> bit & 1, codewords ^ (GOLAY << (bit - 11)), codewords)
    codewords |= data << 11
    errors = [sum(1 << bit for bit in places) for n in range(4) for places in combinations(range(23), n)]
    nearest = np.empty(1 << 23, np.uint16)
    for error in errors:
        nearest[codewords ^ error] = data
    return nearest


def fuzzy_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(place, key, own)``: each fingerprint's keys, with its place in ``values``.

    ``own`` marks the keys from the segments' own codewords, three per fingerprint; the others come
    from one-bit neighbours. Fingerprints within two bits of each other share a key that is ``own``
    on either side.
    """
    values = values.view(np.uint64)
    nearest = codeword_indices()
    flips = np.array([0, *(1 << bit for bit in range(23))], np.uint32)
    places, keys, owns = [], [], []
    for k, (first, bits) in enumerate(SEGMENTS):
        word = (values >> np.uint64(first) & np.uint64((1 << bits) - 1)).astype(np.uint32)
        first, bits = SEGMENTS[k - 1]
        equal = (values >> np.uint64(first) & np.uint64((1 << bits) - 1)).astype(np.int64)
        codes = nearest[word[:, None] ^ flips].astype(np.int64)
        own = codes[:, 0].copy()
        codes.sort(axis=1)
        place, column = np.nonzero(np.diff(codes, axis=1, prepend=-1))
        code = codes[place, column]
        places.append(place)
        keys.append(k << 34 | equal[place] << 12 | code)
        owns.append(code == own[place])
    return np.concatenate(places), np.concatenate(keys), np.concatenate(owns)


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        place, key, own = fuzzy_keys(batch["fingerprint"].to_numpy())
        yield pd.DataFrame({"key": key, "own": own, "fingerprint": batch["fingerprint"].to_numpy()[place],
                            "node": batch["node"].to_numpy()[place]})
    codeword_indices.cache_clear()  # the worker goes on to other tasks; the table is quick to make


def links(nodes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect all pairs within ``distance`` bits.

    ``nodes`` has one row per ``fingerprint`` with its ``node`` id. Where few fingerprints share a key,
    all their pairs are checked. Where many do, each of them names the words one bit away from it
    (or itself, for a distance of 1); those that name the same word are near one another and are
    linked to the smallest, which connects the same documents with far fewer links.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the fuzzy keys cover distances up to {MAX_DISTANCE}, not {distance}")
    keys = nodes.mapInPandas(_keys, "key long, own boolean, fingerprint long, node long").checkpoint()
    sizes = keys.groupBy("key").count().where("count > 1")
    few = keys.join(sizes.where(F.col("count") <= PAIRED).select("key"), "key")
    left = few.where("own").select("key", F.col("node").alias("a"), F.col("fingerprint").alias("fa"))
    right = few.select("key", F.col("node").alias("b"), F.col("fingerprint").alias("fb"))
    pairs = left.join(right, "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= distance)).select("a", "b")
    many = keys.join(sizes.where(F.col("count") > PAIRED).select("key"), "key", "left_semi").groupBy("fingerprint").agg(F.min("node").alias("node"))
    if distance < 2:
        around = many.select("node", "fingerprint", F.explode(_within_one("fingerprint")).alias("word"))
        nearest = many.select(F.col("node").alias("b"), F.col("fingerprint").alias("word"))
        gathered = around.join(nearest, "word").where(
            (F.col("node") < F.col("b")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("word"))) <= distance))
        return pairs.union(gathered.select("node", "b")).distinct()
    around = many.select("node", F.explode(_within_one("fingerprint")).alias("word"))
    centres = around.groupBy("word").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last")
    gathered = around.join(centres, "word").where("a < node").select("a", F.col("node").alias("b"))
    return pairs.union(gathered).distinct()


def _within_one(fingerprint: str) -> Column:
    """The fingerprint and its 64 one-bit neighbours."""
    return F.array(F.col(fingerprint), *(F.col(fingerprint).bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(64)))


def _signed(word: int) -> int:
    return word - (1 << 64) if word >> 63 else word


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = MAX_DISTANCE, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` of every document, and its columns in ``keep``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is
    the smallest ``doc_id`` reachable over links, the document's own included. ``documents`` needs
    ``doc_id`` (integer) and ``text``; other columns are ignored. Only fingerprints link: rows that repeat an id with another
    text have their own components. A document without an id takes part in none (``component_id`` is null).
    """
    marked = documents.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint("text", shingle).alias("fingerprint"), *keep).checkpoint()
    nodes = marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")).checkpoint()
    # ids may repeat, so the fingerprints themselves are the nodes
    components = connected_components(links(nodes.select("fingerprint", F.col("fingerprint").alias("node")), distance))
    placed = nodes.join(components, nodes.fingerprint == components.id, "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    labelled = placed.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(labelled, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"), *keep)
