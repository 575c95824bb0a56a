"""Licence notices in texts, by a positional index of their rare words.

Each notice is indexed by its rarest words (those that the fewest documents hold) and their places in it. Where a
text holds such a word, the notice would have to start so many words before; a start on which all of its rare
words agree is a candidate. There the notice's mandatory key phrase must stand word for word. The score is the share of
the notice's words in place, weighted by rarity. Everything runs as DataFrame expressions, one row per document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """Words of a licence notice in lower case; ``key`` is the part of them that must stand word for word."""

    label: str
    text: str
    key: str


#: Short notices that name a licence; every word counts.
NAMES = [Notice(label, text, text) for label, text in (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)]

#: Openings of the licences' own notices.
NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                  "documentation files the software to deal in the software without restriction", "to any person obtaining a copy of this software"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
           "you may not use this file except in compliance with the license"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
                  "as published by the free software foundation", "under the terms of the gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
                  "conditions are met", "redistribution and use in source and binary forms"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           "distribute this software for any purpose with or without fee"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
]

#: Everything that is no part of a word, in texts whose A-Z may not be lower-cased yet.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Rare words of a notice that its index holds, and the weighted share of its words that must be in place.
RARE, LEAST_SCORE = 2, 0.5


def word_weights(documents: DataFrame, notices: list[Notice], text: str = "text") -> dict[str, float]:
    """The rarity (inverse document frequency) of each word of the notices over all documents."""
    own = sorted({word for notice in notices for word in notice.text.split()})
    held = F.array_intersect(F.split(F.lower(F.col(text)), BETWEEN), F.array(*map(F.lit, own)))
    counted = documents.select(F.explode(held).alias("word")).groupBy("word").count().collect()  # one row per word of the notices
    number, total = {row["word"]: row["count"] for row in counted}, documents.count()
    return {word: math.log((total + 1) / (number.get(word, 0) + 1)) + 1 / (total + 1) for word in own}


def _rarest(notice: Notice, weights: dict[str, float]) -> list[str]:
    """The words by which a notice is looked up, the rarest first."""
    return sorted(set(notice.key.split()), key=lambda word: (-weights[word], word))[:RARE]


def _places(notice: Notice, weights: dict[str, float], words: Column, hits: Column) -> Column:
    """Every place of a notice: ``label``, ``named`` (whether all of it is mandatory), ``start`` and ``score``."""
    own, key = notice.text.split(), notice.key.split()
    before = next(i for i in range(len(own)) if own[i:i + len(key)] == key)

    def starts_by(word: str) -> Column:
        return F.transform(F.filter(hits, lambda hit: hit.word == word), lambda hit: hit.at - before - key.index(word))

    starts = reduce(F.array_intersect, map(starts_by, _rarest(notice, weights)))
    total = sum(weights[word] for word in own)
    verified = F.filter(starts, lambda start: F.slice(words, F.greatest(start + before, F.lit(0)) + 1, len(key)) == F.array(*map(F.lit, key)))

    def score(start: Column) -> Column:
        if own == key:
            return F.lit(1.0)
        in_place = (F.when(F.get(words, start + i) == word, weights[word] / total).otherwise(0.0) for i, word in enumerate(own))
        return F.least(sum(in_place, F.lit(0.0)), F.lit(1.0))

    return F.transform(verified, lambda start: F.struct(
        F.lit(notice.label).alias("label"), F.lit(own == key).alias("named"), start.alias("start"), score(start).alias("score")))


def find_licences(documents: DataFrame, notices: list[Notice] | None = None, text: str = "text") -> DataFrame:
    """``documents`` with ``n_words`` and ``licences``, the places of all licence notices in the whole text.

    A place has the ``label``, whether the notice is only the licence's name (``named``), the ``start`` (the number of words before it)
    and the ``score`` (weighted share of the notice's words in place). A long notice may begin before the text does, with a negative
    ``start``. Words are runs of digits, letters and characters beyond ASCII; A-Z are lower-cased. Null and empty texts have no words
    and no places. Columns of ``documents`` with the new columns' names are replaced.
    """
    notices = [*NAMES, *NOTICES] if notices is None else notices
    weights = word_weights(documents, notices, text)
    rarest = sorted({_rarest(notice, weights)[0] for notice in notices})
    index = sorted({word for notice in notices for word in _rarest(notice, weights)})
    possible = reduce(or_, (F.lower(F.col(text)).contains(word) for word in rarest), F.lit(False))
    split = documents.withColumn("licences", F.split(F.coalesce(text, F.lit("")), BETWEEN))
    parts = F.col("licences")
    empty = (parts[0] == "").cast("int") + ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")
    a_to_z = "".join(map(chr, range(97, 123)))
    words = F.transform(F.filter(parts, lambda word: word != ""), lambda word: F.translate(word, a_to_z.upper(), a_to_z))
    counted = split.withColumns({"n_words": (F.size(parts) - empty).cast("long"), "licences": F.when(F.coalesce(possible, F.lit(False)), words)})
    hits = F.filter(F.transform("licences", lambda word, at: F.struct(word.alias("word"), at.alias("at"))), lambda hit: hit.word.isin(index))
    located = counted.withColumn("licences", F.struct(F.col("licences").alias("words"), hits.alias("hits")))
    found = F.concat(*(_places(notice, weights, F.col("licences.words"), F.col("licences.hits")) for notice in notices))
    found = F.filter(found, lambda place: place.score >= LEAST_SCORE)
    none = F.array().cast("array<struct<label:string,named:boolean,start:int,score:double>>")
    return located.withColumn("licences", F.coalesce(found, none))
