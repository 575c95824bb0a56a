"""Approximate nearest neighbours by cosine, through a neighbour graph.

The graph is built by NN-descent: it starts from rough neighbours (vectors that lie side by side in an
order by random hyperplanes) and improves in rounds, because a neighbour's neighbour is likely to be
a neighbour. Queries then walk the graph greedily: they keep the nearest vectors seen so far and look at
the neighbours of those, until nothing nearer turns up.

Every node (and query) is at home in one of many cells of a few thousand. A round groups rows by cell a few times:
nodes send lists of neighbours, or their vector once to each cell that needs it, and numpy compares what meets there.
Lists travel whole, as a row for each neighbour would make Spark sort many times more rows, and plain groups keep
plans small: a search takes dozens of steps, whose plans pile up in the driver. Copies of one vector are a single
node of the graph. Joins merge sorted rows and never broadcast, as broadcast tables would pile up there too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

#: Neighbours kept per node.
DEGREE = 32
#: Orders by random hyperplanes that give the first neighbours, and vectors compared side by side in each.
ORDERS, SIDE_BY_SIDE = 2, 1024
#: Rounds of neighbours of neighbours.
DESCENTS = 4
#: Nodes (or queries) whose neighbourhoods are compared in one cell.
CELL = 2048
#: Cells at least: with about as many as a node has neighbours, a vector is sent equally often at any size.
CELLS = 32
#: Nearest nodes that a query keeps while it walks.
KEPT = 128

#: Lists of neighbours sent to a cell. A node's own list comes with its vector; others add to it, or tell who lists it.
LINKS = "cell int, node long, vector binary, near array<long>, likeness array<double>"
#: Vectors sent to a cell. Nodes at home there also bring their own neighbours, and ``around``: those and who lists them.
#: Other lists are empty, not null: Spark goes through all nulls again whenever it measures a growing batch.
MET = "cell int, node long, vector binary, farthest double, near array<long>, likeness array<double>, around array<long>"
#: Queries at home with the nodes they keep, and (with ``farthest``) the nodes of a cell they want to be compared with.
WALKS = "cell int, query long, vector binary, near array<long>, likeness array<double>, farthest double, open boolean"
#: Nodes compared with a query, and the nodes around each if the query asked to open them.
SEEN = "cell int, query long, near array<long>, likeness array<double>, open boolean, ways array<array<long>>"


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _unit(batch: Iterable) -> np.ndarray:
    rows = np.array([np.asarray(row, np.float64) for row in batch])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _prepared(nodes: DataFrame, orders: int) -> DataFrame:
    """Nodes with their unit vectors (single precision, to travel light) and a place in each random order.

    A place is given by the sides of random hyperplanes, then by the distance from one more, which spreads
    vectors so near to each other that no hyperplane parts them.
    """

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = _unit(batch["embedding"])
                places = {}
                for k in range(orders):
                    planes = np.random.default_rng(k).normal(size=(rows.shape[1], 31))
                    sides = (rows @ planes[:, 1:] > 0).astype(np.int64) @ (1 << np.arange(61, 31, -1))
                    places[f"place{k}"] = sides + ((rows @ _unit([planes[:, 0]])[0] + 1) * (1 << 30)).astype(np.int64)
                yield pd.DataFrame({"node": batch["node"], "vector": [row.tobytes() for row in rows.astype(np.float32)], **places})

    return nodes.select("node", "embedding").mapInPandas(
        prepare, "node long, vector binary, " + ", ".join(f"place{k} long" for k in range(orders)))


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


def _exact(rows: np.ndarray) -> np.ndarray:
    """Some vectors in double precision and of length 1 again, so that products tell near copies apart."""
    rows = rows.astype(np.float64)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _cell(nodes: np.ndarray, cells: int) -> np.ndarray:
    mixed = nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(cells)).astype(np.int32)


def _by_cell(rows: DataFrame, cells: int, key: str = "cell") -> GroupedData:
    """Rows grouped by cell. Spark would put small cells into one task, but they hold much to compare."""
    return rows.repartition(cells, key).groupBy(key)


def _nearest(of: np.ndarray, near: np.ndarray, likeness: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` nearest of each node (or query), each counted once: by node, nearest first."""
    order = np.lexsort((-likeness, near, of))
    once = np.ones(len(order), bool)
    once[1:] = (np.diff(of[order]) != 0) | (np.diff(near[order]) != 0)
    order = order[once]
    order = order[np.lexsort((near[order], -likeness[order], of[order]))]
    return order[np.arange(len(order)) - np.searchsorted(of[order], of[order]) < most]


def _flat(owners: np.ndarray, *columns: pa.ChunkedArray) -> list[np.ndarray]:
    """The elements of columns of lists, after the owner of each."""
    lengths = pc.fill_null(pc.list_value_length(columns[0]), 0).to_numpy()
    return [np.repeat(owners, lengths), *(pc.list_flatten(column).to_numpy() for column in columns)]


def _lists(ids: np.ndarray, of: np.ndarray, *values: np.ndarray) -> list[pa.Array]:
    """For each of the sorted ``ids`` the list of its values, which are sorted by their owners ``of``."""
    ends = pa.array(np.append(np.searchsorted(of, ids), len(of)).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(column)) for column in values]


def _no_lists(length: int) -> list[pa.Array]:
    """Empty lists of nodes and of likeness."""
    return _lists(np.zeros(length), np.empty(0), np.empty(0, np.int64), np.empty(0))


def _table(schema: str, length: int, **columns) -> pa.Table:
    """A table of ``schema`` whose other columns are null."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary(),
             "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()), "array<array<long>>": pa.list_(pa.list_(pa.int64()))}
    fields = dict(field.split(" ") for field in schema.split(", "))
    return pa.table({name: columns[name] if name in columns else pa.nulls(length, kinds[kind]) for name, kind in fields.items()})


def _side_by_side(prepared: DataFrame, order: int, cells: int, degree: int) -> DataFrame:
    """``LINKS`` to the nearest among the vectors next to each in one random order."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), SIDE_BY_SIDE):
                part = batch.slice(first, SIDE_BY_SIDE)
                ids, rows = part["node"].to_numpy(), _exact(_vectors(part["vector"]))
                likeness = rows @ rows.T
                np.fill_diagonal(likeness, -np.inf)
                most = min(degree, len(ids) - 1)
                if most:
                    near = np.argpartition(-likeness, most - 1, axis=1)[:, :most]
                    numbers = np.arange(len(ids))
                    lists = _lists(numbers, np.repeat(numbers, most), ids[near].ravel(), np.take_along_axis(likeness, near, axis=1).ravel())
                    yield from _table(LINKS, len(ids), cell=_cell(ids, cells), node=ids, near=lists[0], likeness=lists[1]).to_batches()

    place = f"place{order}"
    return (prepared.select("node", "vector", place).repartitionByRange(place).sortWithinPartitions(place, "node")
            .select("node", "vector").mapInArrow(compare, LINKS))


def _merged_links(links: DataFrame, cells: int, degree: int) -> DataFrame:
    """``LINKS``: each node's ``degree`` nearest of all listed for it, and lists of who lists a node, sent to its cell."""

    def merge(table: pa.Table) -> pa.Table:
        own = table.filter(pc.is_valid(table["vector"])).sort_by("node")
        ids = own["node"].to_numpy()
        of, near, likeness = _flat(table["node"].to_numpy(), table["near"], table["likeness"])
        best = _nearest(of, near, likeness, degree)
        of, near, likeness = of[best], near[best], likeness[best]
        lists = _lists(ids, of, near, likeness)
        # of those in one cell who list a node, only the nearest can be among its nearest
        back = _nearest(near, of, likeness, degree)
        listed = np.unique(near)
        back_lists = _lists(listed, near[back], of[back], likeness[back])
        return pa.concat_tables([
            _table(LINKS, len(ids), cell=_cell(ids, cells), node=ids, vector=own["vector"], near=lists[0], likeness=lists[1]),
            _table(LINKS, len(listed), cell=_cell(listed, cells), node=listed, near=back_lists[0], likeness=back_lists[1])])

    return _by_cell(links, cells).applyInArrow(merge, LINKS)


def _met(links: DataFrame, cells: int, degree: int, send: bool) -> DataFrame:
    """``MET``: each node at home and, if ``send``, in the cells of all nodes that it lists or that list it."""

    def meet(table: pa.Table) -> pa.Table:
        at_home = pc.is_valid(table["vector"])
        own, others = table.filter(at_home).sort_by("node"), table.filter(pc.invert(at_home))
        ids = own["node"].to_numpy()
        of, near, likeness = _flat(ids, own["near"], own["likeness"])
        listed, by, back_likeness = _flat(others["node"].to_numpy(), others["near"], others["likeness"])
        back = _nearest(listed, by, back_likeness, degree)
        both = np.append(of, listed[back]), np.append(near, by[back]), np.append(likeness, back_likeness[back])
        around = _nearest(*both, 2 * degree)
        known = np.bincount(np.searchsorted(ids, of), minlength=len(ids))
        farthest = np.full(len(ids), -2.0)
        full = known >= degree
        farthest[full] = likeness[np.cumsum(known)[full] - 1]
        home = _table(MET, len(ids), cell=_cell(ids, cells), node=ids, vector=own["vector"], farthest=farthest, near=own["near"],
                      likeness=own["likeness"], around=_lists(ids, both[0][around], both[1][around])[0])
        if not send:
            return home
        needed = np.unique(np.searchsorted(ids, np.append(of, listed)) * cells + _cell(np.append(near, by), cells))
        needed = needed[needed % cells != table["cell"][0].as_py()]
        sent = home.select(["node", "vector", "farthest"]).take(needed // cells)
        none = _no_lists(len(needed))
        return pa.concat_tables([home, _table(MET, len(needed), cell=(needed % cells).astype(np.int32), node=sent["node"], vector=sent["vector"],
                                              farthest=sent["farthest"], near=none[0], likeness=none[1], around=none[0])])

    return _by_cell(links, cells).applyInArrow(meet, MET)


def _descent(links: DataFrame, cells: int, degree: int) -> DataFrame:
    """One round: all neighbours of a node, to and from it, are compared with one another."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        ids, rows, farthest = table["node"].to_numpy(), _vectors(table["vector"]), table["farthest"].to_numpy()
        own = table.filter(pa.array(_cell(ids, cells) == table["cell"].to_numpy()))
        of, around = _flat(np.arange(len(own)), own["around"])
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for places in np.split(np.searchsorted(ids, around), np.flatnonzero(np.diff(of)) + 1):
            around_one = _exact(rows[places])
            likeness = around_one @ around_one.T
            np.fill_diagonal(likeness, -np.inf)
            a, b = np.nonzero(likeness > farthest[places][:, None])
            found.append((places[a], places[b], likeness[a, b]))
        a, b, likeness = (np.concatenate(parts) for parts in zip(*found, strict=True))
        _, once = np.unique(a * len(ids) + b, return_index=True)
        a, b, likeness = ids[a[once]], ids[b[once]], likeness[once]
        best = _nearest(a, b, likeness, degree)
        better = np.unique(a)
        lists = _lists(better, a[best], b[best], likeness[best])
        return pa.concat_tables([
            _table(LINKS, len(own), **{name: own[name] for name in ("cell", "node", "vector", "near", "likeness")}),
            _table(LINKS, len(better), cell=_cell(better, cells), node=better, near=lists[0], likeness=lists[1])])

    compared = _by_cell(_met(links, cells, degree, send=True), cells).applyInArrow(compare, LINKS)
    return _merged_links(compared, cells, degree)


def neighbour_graph(prepared: DataFrame, count: int, cells: int, degree: int = DEGREE, descents: int = DESCENTS) -> DataFrame:
    """``(cell, node, vector, around)``: each node with about its ``degree`` nearest others and the nearest that list it."""

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["node"].to_numpy()
            none = _no_lists(len(ids))
            yield from _table(LINKS, len(ids), cell=_cell(ids, cells), node=ids, vector=batch["vector"], near=none[0], likeness=none[1]).to_batches()

    links = prepared.select("node", "vector").mapInArrow(at_home, LINKS)
    for order in range(ORDERS):
        links = links.union(_side_by_side(prepared, order, cells, degree))
    links = _merged_links(links, cells, degree).checkpoint()
    if count > SIDE_BY_SIDE:
        for _ in range(descents):
            links = _descent(links, cells, degree).checkpoint()
    return _met(links, cells, degree, send=False).select("cell", "node", "vector", "around").repartition(cells, "cell").checkpoint()


def _merged(rows: DataFrame) -> DataFrame:
    """A side of a join that is sorted and merged, not broadcast, whatever its size."""
    return rows.hint("merge")


def _walk(starts: DataFrame, graph: DataFrame, cells: int, kept: int) -> DataFrame:
    """``(query, near, likeness)``: lists of the ``kept`` nearest nodes that each query node meets on its walk, nearest first.

    A walk goes on from the nodes it keeps and ends when none of their neighbours is nearer than those.
    """

    def measure(nodes: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(asked):
            return _table(SEEN, 0)
        nodes = nodes.sort_by("node")
        rows, queries = _vectors(nodes["vector"]), _vectors(asked["vector"])
        of, near = _flat(np.arange(len(asked)), asked["near"])
        places = np.searchsorted(nodes["node"].to_numpy(), near)
        likeness = np.concatenate([np.einsum("ij,ij->i", _exact(queries[of[i:i + 65536]]), _exact(rows[places[i:i + 65536]])) for i in range(0, len(of), 65536)])
        # a node measured again may differ in the last digits
        enough = likeness >= asked["farthest"].to_numpy()[of] - 1e-15
        of, near, places, likeness = of[enough], near[enough], places[enough], likeness[enough]
        opened = asked["open"].to_numpy()
        ways = nodes["around"].combine_chunks().take(pa.array(places[opened[of]]))
        ends = np.append(0, np.cumsum(np.bincount(of, minlength=len(asked)) * opened)).astype(np.int32)
        lists = _lists(np.arange(len(asked)), of, near, likeness)
        return _table(SEEN, len(asked), cell=_cell(asked["query"].to_numpy(), cells), query=asked["query"], near=lists[0], likeness=lists[1],
                      open=asked["open"], ways=pa.ListArray.from_arrays(pa.array(ends), ways))

    def keep(walks: pa.Table, seen: pa.Table) -> pa.Table:
        walks = walks.sort_by("query")
        ids = walks["query"].to_numpy()
        numbers = np.arange(len(ids))
        of, near, likeness = _flat(numbers, walks["near"], walks["likeness"])
        new = _flat(np.searchsorted(ids, seen["query"].to_numpy()), seen["near"], seen["likeness"])
        is_open = np.append(np.ones(len(of), bool), _flat(seen["open"].to_numpy(), seen["near"])[0])
        ways_at = np.cumsum(is_open) - 1 - len(of)
        of, near, likeness = np.append(of, new[0]), np.append(near, new[1]), np.append(likeness, new[2])
        best = _nearest(of, near, likeness, kept)
        of, near, likeness, is_open, ways_at = of[best], near[best], likeness[best], is_open[best], ways_at[best]
        # next: what lies around the nodes just opened, and kept nodes that are not open yet
        just = is_open & (ways_at >= 0)
        ways = pc.list_flatten(seen["ways"]).combine_chunks().take(pa.array(ways_at[just]))
        ahead_of, ahead = _flat(of[just], ways)
        nodes, codes = np.unique(np.append(near, ahead), return_inverse=True)
        codes += np.append(of, ahead_of) * len(nodes)
        ahead = np.union1d(np.setdiff1d(codes[len(of):], codes[:len(of)]), codes[:len(of)][~is_open])
        ahead_of, ahead = (ahead // len(nodes), nodes[ahead % len(nodes)]) if len(nodes) else (ahead, ahead)
        known = np.bincount(of, minlength=len(ids))
        farthest = np.full(len(ids), -2.0)
        farthest[known >= kept] = likeness[np.cumsum(known)[known >= kept] - 1]
        # before a query has enough nodes to tell which are near, it opens none of many
        opens = (known >= kept) | (np.bincount(ahead_of, minlength=len(ids)) <= kept)
        to, order = np.unique(ahead_of * cells + _cell(ahead, cells), return_inverse=True)
        sort = np.argsort(order, kind="stable")
        asking = to // cells
        lists = _lists(numbers, of[is_open], near[is_open], likeness[is_open])
        return pa.concat_tables([
            _table(WALKS, len(ids), cell=walks["cell"], query=ids, vector=walks["vector"], near=lists[0], likeness=lists[1]),
            _table(WALKS, len(to), cell=(to % cells).astype(np.int32), query=ids[asking], vector=walks["vector"].take(pa.array(asking)),
                   near=_lists(np.arange(len(to)), order[sort], ahead[sort])[0], likeness=_no_lists(len(to))[1], farthest=farthest[asking], open=opens[asking])])

    def together(a: DataFrame, b: DataFrame, function: Callable, schema: str) -> DataFrame:
        return _by_cell(a, cells).cogroup(_by_cell(b.withColumnRenamed("cell", "at"), cells, "at")).applyInArrow(function, schema)

    own = graph.join(_merged(starts), "node", "left_semi")
    none = F.array().cast("array<long>").alias("near"), F.array().cast("array<double>").alias("likeness")
    seen = own.select("cell", F.col("node").alias("query"), F.array("node").alias("near"), F.array(F.lit(1.0)).alias("likeness"), F.lit(True).alias("open"), F.array("around").alias("ways"))
    walks = together(own.select("cell", F.col("node").alias("query"), "vector", *none), seen, keep, WALKS).checkpoint()
    while not (asked := walks.where("farthest is not null")).isEmpty():
        seen = together(graph, asked, measure, SEEN)
        walks = together(walks.where("farthest is null"), seen, keep, WALKS).checkpoint()
    return walks.select("query", "near", "likeness")


def cosine(a: Column, b: Column) -> Column:
    """The cosine of two vectors in double precision."""

    def dot(a: Column, b: Column) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """For each row of ``vectors`` that ``queries`` selects, its ``k`` nearest other rows.

    ``vectors`` has ``vec_id`` (integer) and ``embedding`` (array of numbers); other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double precision; ties go
    to the smaller ``vec_id``. Rows without an id, and vectors that are null, all zero or hold null or
    non-finite components, take no part. Vectors are compared with those of the same length. Rows that repeat an id
    with its vector count once. A query that has fewer than ``k`` candidates gets them all.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    lengths = rows.groupBy(F.size("embedding").alias("length")).agg(F.bool_or(queries).alias("asked"), F.count("*").alias("rows"))
    found = [_nearest_rows(rows.where(F.size("embedding") == row["length"]), queries, k) for row in lengths.where("asked and rows > 1").collect()]
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, found) if found else none


def _nearest_rows(rows: DataFrame, queries: Column, k: int) -> DataFrame:
    """``nearest_neighbours`` for usable vectors of one length."""
    asked = rows.where(queries)
    order = Window.partitionBy("embedding").orderBy("vec_id")
    # of each vector's copies, only the first k + 1 can be among a query's nearest
    copies = rows.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k + 1).drop("rank").distinct()
    nodes = copies.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("copies")).checkpoint()
    count = nodes.count()
    prepared = _prepared(nodes, ORDERS).checkpoint()
    cells = max(CELLS, count // CELL)
    graph = neighbour_graph(prepared, count, cells)
    asked = asked.distinct().join(_merged(nodes.select("node", "embedding")), "embedding").select(F.col("vec_id").alias("query_id"), "node").checkpoint()
    met = _walk(asked.select("node").distinct(), graph, cells, KEPT)
    # single precision may swap the closest neighbours, so some more are measured exactly
    near = met.select("query", F.explode(F.slice("near", 1, 4 * (k + 1))).alias("near"))
    own = nodes.select(F.col("node").alias("query"), F.col("embedding").alias("own"))
    other = nodes.select(F.col("node").alias("near"), F.col("embedding").alias("other"), "copies")
    scored = near.join(_merged(own), "query").join(_merged(other), "near").select("query", "copies", cosine(F.col("own"), F.col("other")).alias("score"))
    single = scored.select("query", F.explode("copies").alias("vec_id"), "score")
    first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    single = single.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k + 1).drop("rank")
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(_merged(single), asked.node == single.query).where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
