"""Document fingerprints as threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Documents of any length
are sampled at the same rate, so a short text's share in a long one can be estimated, and sketches of
parts merge into the sketch of the whole. A text so short that none of its hashes is low enough keeps all
of them until it is merged with others. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words per shingle.
SHINGLE = 5
#: One hash in so many is kept.
SCALE = 4
_KEPT_BELOW = (1 << 32) // SCALE


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingles(text: Column) -> Column:
    """The hash (0 to 2^32) of every shingle of a whole text.

    Words are runs between ASCII white space; a text of fewer than five is one shingle, one without
    words (or null) has none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda word: word != "")

    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftrightunsigned(
            F.xxhash64(*(F.coalesce(F.get(words, i + k), F.lit(0)) for k in range(SHINGLE))), 32))

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return _let(hashed, lambda own: F.when(F.size(own) > 0, hashes(own)).otherwise(F.array().cast("array<bigint>")))


def _keep(hashes: Column) -> Column:
    """The hashes below the threshold, or all if there are none."""
    return _let(hashes, lambda all_: _let(
        F.filter(all_, lambda h: h < _KEPT_BELOW), lambda low: F.when(F.size(low) > 0, low).otherwise(all_)))


def sketch(text: Column) -> Column:
    """The sketch of a whole text: distinct kept hashes in ascending order; empty for a text without words."""
    return F.array_sort(F.array_distinct(_keep(_shingles(text))))


def is_complete(sketch: Column) -> Column:
    """Whether a sketch holds all its text's hashes because none is below the threshold."""
    return F.coalesce(F.get(sketch, F.lit(0)) >= _KEPT_BELOW, F.lit(False))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other holds too; 1 for two empty sketches, 0 for one.

    Null if only one sketch is complete: that text is too short to estimate its share, and ``share_held`` counts it.
    """
    smaller = F.least(F.size(a), F.size(b))
    return (F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).when(smaller == 0, F.lit(0.0))
            .when(is_complete(a) == is_complete(b), F.size(F.array_intersect(a, b)) / smaller))


def share_held(sketch: Column, text: Column) -> Column:
    """Share of a sketch's hashes that are among all shingles of a whole text."""
    return F.size(F.array_intersect(sketch, _shingles(text))) / F.size(sketch)


def merge(a: Column, b: Column) -> Column:
    """The sketch of two texts' shingles together."""
    return F.array_sort(_keep(F.array_union(a, b)))


def as_text(hashes: Column) -> Column:
    """A sketch as text: eight hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def _with_next(keys: DataFrame) -> DataFrame:
    """``keys`` with ``next``, the key that follows in descending order (nulls last); the first follows the last.

    Keys are cut into ranges, each ordered on its own; a range's last key then meets the next range's first, so no
    task orders more than a range, however ids are spread.
    """
    order = [F.desc_nulls_last("key.doc_id"), F.asc("key.hash")]
    ranges = keys.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("range").orderBy(*order)
    paired = ranges.withColumns({"next": F.lead("key").over(inside), "place": F.row_number().over(inside)})
    firsts = paired.where("place = 1").select("range", "key")
    following = firsts.select("range", F.lead("key").over(Window.orderBy("range")).alias("following"))  # a row per range
    top = firsts.agg(F.min_by("key", "range"))
    return paired.join(following, "range").withColumn("next", F.coalesce("next", "following", top.scalar())).drop("range", "place", "following")


def compare_with_edited(documents: DataFrame) -> DataFrame:
    """Each document beside a copy whose last third is replaced by the start of the next document.

    The next document is the one with the next lower ``doc_id``; of documents that share an id, the one whose text has the
    next higher hash. Those without an id come last, and the very last is followed by the first. Returns one row per
    row of ``documents``: ``doc_id``, ``text`` (null as empty), ``sketch``, ``edited``, ``edited_sketch``, and ``near_edited``
    and ``near_next``, the likeness to the edited copy and to the next document. Likeness is estimated from the sketches
    and counted exactly for texts that are too short for that.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(key, "text")
    texts = rows.groupBy("key").agg(F.first("text").alias("text"))  # alike in both joins, so texts are sent once
    own = texts.withColumn("sketch", sketch(F.col("text")))
    cut = F.floor(F.length("text") / 3).cast("int")

    # sketched before they are grouped, so that no text is sent to put the keys in order
    asking = rows.select("key", cut.alias("needs"), sketch(F.col("text")).alias("sketch")).select(
        "key", F.struct("needs", F.when(is_complete(F.col("sketch")), F.col("sketch")).alias("short")).alias("asks"))
    pairs = _with_next(asking.groupBy("key").agg(
        F.first("asks").alias("asks"), F.count(F.lit(1)).alias("copies"))).select("key", "next", "copies", "asks.*").checkpoint()
    asked = pairs.select(F.col("next").alias("key"), F.col("key").alias("by"), "copies", "needs", "short")
    given = own.join(asked, "key").select(
        F.col("by").alias("key"), "copies", F.expr("left(text, needs)").alias("start"), F.col("sketch").alias("next_sketch"),
        F.when(F.isnotnull("short"), share_held(F.col("short"), F.col("text"))).alias("held_by_next"))

    def replaced(start: Column) -> Column:
        return F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - cut), F.substring(start, F.lit(1), cut))

    # of equal rows, all but the last are followed by their own copy
    last = F.struct(F.lit(1).cast("long").alias("rows"), F.col("start"), F.coalesce(
        likeness(F.col("sketch"), F.col("next_sketch")), "held_by_next", share_held(F.col("next_sketch"), F.col("text"))).alias("near_next"))
    others = F.struct((F.col("copies") - 1).alias("rows"), F.col("text").alias("start"), F.lit(1.0).alias("near_next"))
    followed = own.join(given, "key").select(
        "key.doc_id", "text", "sketch", F.explode(F.when(F.col("copies") > 1, F.array(last, others)).otherwise(F.array(last))).alias("next"))
    edited = followed.withColumn("edited", replaced(F.col("next.start"))).withColumn("edited_sketch", sketch(F.col("edited")))
    near_edited = F.coalesce(
        likeness(F.col("sketch"), F.col("edited_sketch")),
        F.when(is_complete(F.col("sketch")), share_held(F.col("sketch"), F.col("edited"))).otherwise(share_held(F.col("edited_sketch"), F.col("text"))))
    compared = edited.select("doc_id", "text", "sketch", "edited", "edited_sketch", near_edited.alias("near_edited"), "next.near_next",
                             F.explode(F.sequence(F.lit(1).cast("long"), F.col("next.rows"))).alias("row"))
    return compared.drop("row")
