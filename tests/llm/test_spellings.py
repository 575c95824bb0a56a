"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random

import pytest

from touchline.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None))
    return rows


@pytest.mark.parametrize("slice_size", [4096, 3])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, slice_size):
    monkeypatch.setattr(spellings, "SLICE", slice_size)
    pick = random.Random(3)
    counts = {"".join(pick.choices("abé", k=pick.randint(1, 7))): 5 * 5 ** pick.randint(0, 4) for _ in range(400)}
    counts |= {"x" * 3000: 5, "x" * 3001: 50, "aaaa": 7, "aaaaa": 7}  # very long words, and a letter that repeats
    rows = spark.createDataFrame([(word, n, "own") for word, n in counts.items()], "word string, n long, near string")
    result = spellings.spelling_variants(rows)
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = [tuple(row) for row in result.collect()]
    assert len(found) == len(counts)
    assert set(found) == expected(counts)


def test_words_of_whole_texts_are_counted(spark):
    texts = [None, "", "Straße, straße! ÉTÉ été", "don't 3times " * 3, "y" * 20_000]
    rows = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    counted = {row.word: row.n for row in spellings.count_words(rows, least_length=3).collect()}
    assert counted == {"straße": 2, "ÉtÉ": 1, "été": 1, "don": 3, "times": 3, "y" * 20_000: 1}
    assert spellings.count_words(rows.limit(0)).count() == 0


def test_rare_null_and_repeated_words(spark):
    rows = spark.createDataFrame([("colour", 3), ("colour", 3), ("color", 40), ("colr", 4), (None, 9), ("", 9)], "word string, n long")
    found = {tuple(row) for row in spellings.spelling_variants(rows).collect()}
    assert found == {("colour", "color", "color", 6, 1, 40), ("color", None, "color", 40, 1, None)}
    assert spellings.spelling_variants(rows.limit(0)).count() == 0
    with pytest.raises(ValueError, match="more frequent"):
        spellings.spelling_variants(rows, times=1)
