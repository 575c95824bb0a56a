"""Sketches against exact shares of shingles, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from touchline.llm import sketches


def words(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("aeinorst", k=6)) for _ in range(count)]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    own = (text or "").split()
    return {tuple(own[i:i + 5]) for i in range(max(len(own) - 4, 1))} if own else set()


def share(a: str | None, b: str | None) -> float:
    a, b = shingles(a), shingles(b)
    return len(a & b) / min(len(a), len(b)) if a and b else float(a == b)


def test_merged_parts_equal_the_whole(spark):
    rows = []
    for seed in range(60):
        own = words(seed, 6 + seed * 2)
        cut = random.Random(seed).randint(1, len(own) - 5)
        rows.append((" ".join(own[:cut + 4]), " ".join(own[cut:]), " ".join(own)))  # every shingle lies in a part
    merged = spark.createDataFrame(rows, "a string, b string, whole string").select(
        sketches.merge(sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))).alias("merged"), sketches.sketch(F.col("whole")).alias("whole"))
    assert all(row.merged == row.whole for row in merged.collect())


def test_share_of_short_excerpts(spark):
    long = words(1, 400)
    rows = [(" ".join(long[i:i + 6]), " ".join(long)) for i in range(100)] + [(" ".join(words(i + 2, 6)), " ".join(long)) for i in range(100)]
    a, b = sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))
    got = spark.createDataFrame(rows, "a string, b string").select(sketches.likeness(a, b), sketches.share_held(a, F.col("b"))).collect()
    assert {estimate for estimate, _ in got[:100]} == {1.0, None}  # too short to estimate is not the same as unlike
    assert {estimate for estimate, _ in got[100:]} == {0.0, None}
    assert [exact for _, exact in got] == [1.0] * 100 + [0.0] * 100


def test_every_row_is_compared(spark):
    long = " ".join(words(1, 3000))
    rows = [(9, long), (8, " ".join(long.split()[:2000])), (7, "one two three"), (7, "one two three"), (7, "four five six seven eight nine"),
            (6, None), (5, ""), (5, long), (10**15, "a"), (-4, " ".join(words(3, 6))), (None, "no id"), (None, None), (3, long), (2, "x y 日本 🎉 b")]
    documents = spark.createDataFrame([(i, text, "own", "own") for i, text in rows], "doc_id long, text string, sketch string, next string")
    got = sketches.compare_with_edited(documents).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == sorted((str(i), text or "") for i, text in rows)

    hashes = {r.text: r.hash for r in documents.select(F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash")).collect()}
    ordered = sorted(((i, text or "") for i, text in rows), key=lambda row: (row[0] is None, -(row[0] or 0), hashes[row[1]]))
    expected = []
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        expected.append((str(i), text, edited, share(text, edited), share(text, following)))
    compared = sorted((str(r.doc_id), r.text, r.edited, r.near_edited, r.near_next) for r in got)
    for found, right in zip(compared, sorted(expected), strict=True):
        assert found[:3] == right[:3]
        assert found[3:] == pytest.approx(right[3:], abs=0.1)


def test_one_row_and_none(spark):
    one = sketches.compare_with_edited(spark.createDataFrame([(1, "abc")], "doc_id long, text string")).collect()
    assert [(r.edited, r.near_next) for r in one] == [("aba", 1.0)]
    assert sketches.compare_with_edited(spark.createDataFrame([], "doc_id long, text string")).collect() == []
