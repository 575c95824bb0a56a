"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (two bigint columns): the smallest id it is connected to.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest node it
    knows. Long chains halve with each round, and a hub's links stay separate rows, so no
    neighbourhood is ever gathered in one place. Rounds end when nothing changes.
    """
    a, b = links.columns
    links = _links(links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("m")))
    state = _state(links)
    while state[0]:
        both = links.union(links.select("m", "v")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(smallest, "u").select("v", "m").distinct()
        smallest = larger.groupBy("v").agg(F.min("m").alias("low"))
        joined = larger.join(smallest, "v")
        links = _links(joined.select(F.col("m").alias("v"), F.col("low").alias("m")).union(joined.select("v", "low")))
        before, state = state, _state(links)
        if state == before:
            break
    return links.toDF("id", "component").union(links.select("m", "m").distinct())


def _links(links: DataFrame) -> DataFrame:
    return links.where("v > m").distinct().checkpoint()


def _state(links: DataFrame) -> tuple[int, int]:
    """Number and content hash of the links."""
    return tuple(links.agg(F.count(F.lit(1)), F.coalesce(F.expr("bit_xor(xxhash64(v, m))"), F.lit(0))).first())
