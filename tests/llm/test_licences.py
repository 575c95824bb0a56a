"""Licence notices against a plain search at every word, on texts made up for the tests."""

from __future__ import annotations

import random
import re

from touchline.llm import licences

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def names_in(text: str | None) -> tuple[int, list[tuple[str, int]]]:
    words = WORD.findall((text or "").translate(A_TO_Z))
    return len(words), sorted((notice.label, i) for notice in licences.NAMES for i in range(len(words))
                              if words[i:i + len(notice.text.split())] == notice.text.split())


def test_names_equal_a_search_at_every_word(spark):
    pick = random.Random(7)
    parts = ["Under the ", "MIT ", "license", ", ", "Apache License, Version 2", ".0 ", "CC BY", "-NC ", "cc ", "é", "İ ", "under the mit license ", "\n", "2 "]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 25))) for _ in range(150)]
    texts += [None, "", " ", "--", "a" * 50_000, "cc by nc " * 3000, texts[0]]
    rows = spark.createDataFrame([(i, text, "own", 1) for i, text in enumerate(texts)], "doc_id int, text string, licences string, n_words int")
    found = licences.find_licences(rows).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (row.n_words, sorted((place.label, place.start) for place in row.licences if place.named)) == names_in(texts[row.doc_id])
    assert licences.find_licences(rows.limit(0)).count() == 0


def test_long_notices_may_differ_outside_their_key_phrase(spark):
    granted = licences.NOTICES[0].text
    texts = [
        "Intro. " + granted, granted.replace("hereby granted", "herewith given"), " ".join(granted.split()[4:]), granted.replace("copy", "part"),
        "This work is licensed under the GNU General Public License, version 3.", "to any person obtaining a copy of this software"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row.doc_id: [(place.label, place.start, round(place.score, 1)) for place in row.licences] for row in licences.find_licences(rows).collect()}
    assert found[0] == [("mit", 1, 1.0)]
    assert found[1][0][:2] == ("mit", 0) and 0.8 <= found[1][0][2] < 1.0
    assert found[2][0][:2] == ("mit", -4)
    assert found[3] == []  # the key phrase is broken
    assert found[4] == [("gpl-3", 3, 1.0)]
    assert found[5] == []  # too little of the notice
