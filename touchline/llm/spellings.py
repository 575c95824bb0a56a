"""Grouping the spelling variants of words by blocked Gram matrices.

Two words that differ in one character have nearly the same letters: the vectors that count their letters
are at a squared distance of two at most. A product of two blocks of such vectors gives all their distances at
once, and only the few pairs that pass are compared character by character.

Blocks hold words of adjacent lengths that share a half. One edit lies in the first or in the last half of a
word, so the other half is the same in both words, and every pair meets in a block. Words are sent to blocks
as rows, and blocks that many words share are cut into slices that meet in pairs, so no task holds a whole one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import TEXTS_AT_ONCE

#: Letters of a word, after A-Z became a-z.
WORD = re.compile("[a-zÀ-ÿ]+")

#: Letters are counted in so many classes (code point modulo this); classes that letters share only bring words closer.
CLASSES = 64

#: Words in a slice of a block, and words compared at once with those after them.
SLICE, STRIPE = 4096, 256

#: Distinct words counted in a task before their counts are sent on, and words held while looking for pairs.
COUNTED, HELD = 500_000, 50_000


def count_words(texts: DataFrame, column: str = "text", least_length: int = 6) -> DataFrame:
    """``word`` and ``n``: how often each word of at least ``least_length`` characters occurs in all whole texts.

    Words are runs of the letters a-z, A-Z and U+00C0 to U+00FF; only A-Z are lower-cased. Null and empty texts
    have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for text in batch.column(0).slice(first, TEXTS_AT_ONCE).to_pylist():
                    seen.update(WORD.findall(_lower(text or "")))
                if len(seen) > COUNTED:
                    yield _counted(seen, least_length)
                    seen.clear()
        yield _counted(seen, least_length)

    return texts.select(column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _lower(text: str) -> str:
    return text.encode("utf-8", "replace").lower().decode()


def _counted(seen: Counter[str], least_length: int) -> pa.RecordBatch:
    kept = [(word, n) for word, n in seen.items() if len(word) >= least_length]
    return pa.RecordBatch.from_arrays(
        [pa.array([word for word, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])


def _blocks(words: DataFrame) -> DataFrame:
    """``block``, ``part``, ``longer``, ``word`` and ``n``: each word once per block.

    A block belongs to a length and a half. It holds words of that length and the ``longer`` ones of the next.
    Its number ends in 1 for last halves. Rows of a block with different ``part`` are compared, and all its rows if
    ``part`` is 0.
    """
    length = F.length("word")

    def halves(shorter, longer):
        half = F.floor(shorter / 2).cast("int")
        return [F.struct(shorter.alias("length"), F.lit(last).alias("last"), F.lit(longer).alias("longer"), shared.alias("half"))
                for last, shared in enumerate((F.left("word", half), F.right("word", shorter - half)))]

    sent = words.select("word", "n", F.explode(F.array(*halves(length, False), *halves(length - 1, True))).alias("at"))
    number = F.shiftleft(F.xxhash64("at.length", "at.half"), 1) + F.col("at.last")
    sent = sent.where("at.length > 0").select(number.alias("block"), "at.longer", "word", "n")
    large = sent.groupBy("block").count().where(F.col("count") > SLICE).select(
        "block", F.ceil(F.col("count") / SLICE).cast("int").alias("slices"))
    own, other = F.pmod(F.xxhash64("word"), F.col("slices")).cast("int"), F.col("other")
    met = F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high"))
    sliced = (
        sent.join(large, "block").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).withColumn("met", met)
        .select(F.shiftleft(F.xxhash64("block", "met.low", "met.high"), 1) + F.col("block").bitwiseAND(F.lit(1)),
                F.when(F.col("own") == other, 0).otherwise(F.when(F.col("own") < other, 1).otherwise(2)), "longer", "word", "n")
    )
    whole = sent.join(large, "block", "left_anti").select("block", F.lit(0).alias("part"), "longer", "word", "n")
    return whole.union(sliced)


def _letters(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (a numpy string array) as code points from the left and from the right, and their lengths."""
    width = max(1, words.dtype.itemsize // 4)
    left = words.view(np.uint32).reshape(len(words), width)
    lengths = np.char.str_len(words)
    places = np.arange(width)[None, :] - (width - lengths)[:, None]
    right = np.where(places >= 0, np.take_along_axis(left, np.maximum(places, 0), axis=1), 0)
    return left, right[:, ::-1], lengths


def pairs_in_blocks(blocks: np.ndarray, parts: np.ndarray, longer: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(i, j)`` of all pairs of words of one block that differ by exactly one edit; rows are sorted by block.

    Two longer words are left to the block of their own length, and words that share both halves to that of the first.
    """
    left, right, lengths = _letters(words)
    row, column = np.nonzero(left)
    letters = np.bincount(row * CLASSES + left[row, column] % CLASSES, minlength=len(words) * CLASSES)
    letters = letters.reshape(-1, CLASSES).astype(np.float32)
    squares = (letters**2).sum(axis=1)
    ends = np.searchsorted(blocks, blocks, side="right")
    first, second = [], []
    for start in range(0, len(words), STRIPE):
        stop = min(start + STRIPE, len(words))
        end = ends[stop - 1]
        distances = squares[start:stop, None] + squares[None, start:end] - 2 * (letters[start:stop] @ letters[start:end].T)
        i, j = np.nonzero(distances <= 2)
        i, j = i + start, j + start
        kept = (j > i) & (blocks[i] == blocks[j]) & ((parts[i] == 0) | (parts[i] != parts[j])) & ~(longer[i] & longer[j])
        first.append(i[kept])
        second.append(j[kept])
    i, j = np.concatenate(first), np.concatenate(second)
    # a column of zeros ends the run of equal characters of words that are equal up to there
    edge = np.zeros((len(i), 1), bool)
    alike = np.hstack([(left[i] == left[j]) & (left[i] > 0), edge]).argmin(axis=1)
    alike_last = np.hstack([(right[i] == right[j]) & (right[i] > 0), edge]).argmin(axis=1)
    shorter = np.minimum(lengths[i], lengths[j])
    same = lengths[i] == lengths[j]
    near = np.where(same, alike + alike_last == shorter - 1, alike + alike_last >= shorter)
    own = blocks[i] & 1 == (alike < shorter // 2)
    return i[near & own], j[near & own]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    waiting = 0
    for batch in batches:
        held.append(batch)
        waiting += batch.num_rows
        if waiting >= HELD:
            table = pa.Table.from_batches(held).combine_chunks()
            blocks = table.column("block").to_numpy()
            cut = int(np.searchsorted(blocks, blocks[-1]))  # the last block may go on
            if cut:
                yield _summary(table.slice(0, cut))
            held = table.slice(cut).to_batches()
            waiting = table.num_rows - cut
    if waiting:
        yield _summary(pa.Table.from_batches(held))


def _summary(table: pa.Table) -> pa.RecordBatch:
    """For each word with near words in its block: their number, and the most frequent one."""
    blocks, parts, longer, n = (table.column(name).to_numpy() for name in ("block", "part", "longer", "n"))
    words = np.array(table.column("word").to_pylist(), dtype=str)
    i, j = pairs_in_blocks(blocks, parts, longer, words)
    order = np.lexsort((words, -n))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    own, other = np.concatenate([i, j]), np.concatenate([j, i])
    number = np.bincount(own, minlength=len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, own, rank[other])
    found = np.flatnonzero(number)
    best = order[best[found]]
    return pa.RecordBatch.from_arrays(
        [pa.array(words[found].tolist(), pa.string()), pa.array(number[found], pa.int64()),
         pa.array(words[best].tolist(), pa.string()), pa.array(n[best], pa.int64())],
        ["word", "n_near", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near words: ``word``, ``n_near`` (how many), ``near`` (the most frequent one) and ``near_n``.

    ``words`` has distinct non-empty ``word`` and their frequency ``n``. Near words differ by exactly one inserted,
    deleted or replaced character. Of equally frequent ones, the first in code-point order counts.
    """
    found = _blocks(words).repartition("block").sortWithinPartitions("block").mapInArrow(
        _neighbours, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))


def spelling_variants(counts: DataFrame, least_n: int = 5, times: int = 5) -> DataFrame:
    """Each word with the word that it is a variant of.

    ``counts`` has ``word`` and its frequency ``n``, as from ``count_words``; other columns are ignored, rows of one word
    are added up, and null or empty words and words seen less than ``least_n`` times are left out. A word's ``form`` is its
    most frequent near word, if that is at least ``times`` as frequent. ``root`` is reached by following forms to the last.
    Returns ``word``, ``form`` (null if none), ``root`` (the word itself if it has no form), ``n``, ``n_near`` (number of
    near words) and ``form_n``.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants, so times must be more than 1")
    words = counts.where("word != ''").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_n).checkpoint()
    near = near_words(words)
    is_form = F.col("near_n") >= times * F.col("n")
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"),
        F.when(is_form, F.col("near_n")).alias("form_n")).checkpoint()
    tops = _tops(known.where("form is not null").select("word", F.col("form").alias("top")))
    return known.join(tops, "word", "left").select(
        "word", "form", F.coalesce("top", "word").alias("root"), "n", "n_near", "form_n")


def _tops(links: DataFrame) -> DataFrame:
    """Follow links to their last word; each round doubles the steps taken, and frequencies grow, so there is no circle."""
    while True:
        onward = links.select(F.col("word").alias("top"), F.col("top").alias("onward"))
        links = links.join(onward, "top", "left").select("word", F.coalesce("onward", "top").alias("top"),
                                                         F.isnotnull("onward").alias("moved")).checkpoint()
        moved = links.where("moved").limit(1).count()
        links = links.drop("moved")
        if not moved:
            return links
