"""The prefix trie of conversations, from the longest common prefixes of sorted neighbours.

Sorted by their turns, all conversations that start alike stand side by side, so every shared beginning is an
interval. A sparse table gives the least common prefix of any range of neighbours in one step, and with it each
beginning finds both ends of its interval by binary search, independently of all others.

Different conversations are sorted into blocks, one per task. An interval that reaches over a block's edge is found
in parts whose numbers add up, as everything is counted in the block where it first occurs.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns in a block, about.
BLOCK_TURNS = 500_000

#: Bytes that stand for a turn in a sequence.
TURN = 16

PARTS = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, "
         "sequence_id binary, spans binary, parent_spans binary")


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (role and text, null as empty) of every conversation, in the order of ``turn``, null first.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns that share a number are ordered by role, then text.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``sequence_id``, ``sequence`` and ``chars`` of every conversation.

    ``conversations`` has ``conv_id`` and ``turns`` (role and text; null is empty everywhere). ``sequence`` holds a digest of each
    turn, so conversations that start alike have sequences that start alike; ``chars`` is the length of each turn's text.
    """
    def digest(turn):
        role = F.coalesce(turn.role, F.lit(""))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, F.coalesce(turn.text, F.lit(""))))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, digest), "")).alias("sequence"),
        F.transform(turns, lambda turn: F.coalesce(F.length(turn.text), F.lit(0))).alias("chars"),
    ).select("conv_id", F.unhex(F.md5("sequence")).alias("sequence_id"), "sequence", "chars")


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """``table[k][i]`` is the least of the ``2**k`` values from ``i`` on."""
    table = [values]
    while 1 << len(table) <= len(values):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def least_between(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value from each ``first`` to each ``last``, both included."""
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), table[0].dtype)
    for k in np.unique(level):
        own = level == k
        out[own] = np.minimum(table[k][first[own]], table[k][last[own] - (1 << int(k)) + 1])
    return out


def extents(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the intervals around ``at`` in which all sequences share their first ``depth`` turns.

    ``table`` is the sparse table of how many turns each sequence shares with the one before it.
    """
    left, right, size = at.copy(), at.copy(), len(table[0])
    for k in reversed(range(len(table))):
        step = 1 << k
        begin = np.maximum(left - step + 1, 0)
        left -= step * ((left >= step) & (table[k][begin] >= depth))
        begin = np.minimum(right + 1, size - step)
        right += step * ((right + step < size) & (table[k][begin] >= depth))
    return left, right


def shared_turns(turns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each sequence shares with the one before it (the first: -1); ``turns`` are those of all, in a row."""
    common = np.minimum(lengths[1:], lengths[:-1])
    starts = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(common)), common)
    place = np.arange(len(row)) - np.repeat(np.cumsum(common) - common, common)
    differs = turns[starts[row + 1] + place] != turns[starts[row] + place]
    np.minimum.at(common, row[differs], place[differs])
    return np.append(-1, common)


def _beginnings(sequence: bytes) -> np.ndarray:
    """A key for each beginning of a sequence, the empty one first."""
    keys = [bytes(TURN)]
    for at in range(0, len(sequence), TURN):
        keys.append(hashlib.md5(keys[-1] + sequence[at:at + TURN]).digest())
    return np.array(keys, object)


def block_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The trie's nodes in one block of different sequences; those that reach over its edges have a key in ``spans``.

    ``rows`` has ``sequence``, ``sequence_id``, ``chars``, ``n`` (its conversations), ``conv_id`` (the smallest of them) and
    ``outside``: whether the row only shows the nearest sequence before or after the block.
    """
    rows = rows.sort_values("sequence", ignore_index=True)
    lengths = rows["sequence"].str.len().to_numpy(np.int64) // TURN
    shared = shared_turns(np.frombuffer(b"".join(rows["sequence"]), f"V{TURN}"), lengths)
    own = np.flatnonzero(~rows["outside"].to_numpy(bool))
    before, after = shared[own], np.append(shared, -1)[own[-1] + 1]
    rows, lengths, last = rows.iloc[own], lengths[own], len(own) - 1
    n, conv_ids = rows["n"].to_numpy(), sparse_table(rows["conv_id"].to_numpy())

    # every beginning where it first occurs, and all beginnings of the block's first sequence
    lowest = before + 1
    lowest[0] = 0
    number = lengths - lowest + 1
    offset = np.cumsum(number) - number
    at = np.repeat(np.arange(len(own)), number)
    depth = np.arange(len(at)) - offset[at] + lowest[at]
    table = sparse_table(np.append(-1, before[1:]))
    left, right = extents(table, at, depth)
    parent_left, parent_right = extents(table, at, depth - 1)

    # characters saved: those of all members from the node's text on, less each different text once
    chars = np.concatenate([[0], *rows["chars"]]).astype(np.int64).cumsum()
    start = np.cumsum(lengths) - lengths
    end = chars[start + lengths]
    first_new = chars[start + np.maximum(before, 0)]
    members, leaves = _up_to(n), _up_to(np.append(before[1:], after) < lengths)
    texts, different = _up_to(n * (end - chars[start])), _up_to(end - first_new)
    above = chars[start[left] + np.maximum(depth - 1, 0)]
    n_convs = members[right + 1] - members[left]
    all_texts = texts[right + 1] - texts[left] - n_convs * (above - chars[start[left]])
    once = different[right + 1] - different[left + 1] + end[left] - np.maximum(first_new[left], above)

    is_new = depth > before[at]
    child = is_new & (depth > 0)
    parent = offset[parent_left] + depth - 1 - lowest[parent_left]
    ending = is_new & (depth == lengths[at])
    sequence_ids = rows["sequence_id"].to_numpy(object)[at]
    sequence_ids[~ending] = None

    beginnings = _beginnings(rows["sequence"].iloc[0]), _beginnings(rows["sequence"].iloc[-1])

    def spans(left: np.ndarray, right: np.ndarray, depth: np.ndarray) -> np.ndarray:
        keys = np.full(len(depth), None, object)
        for reaches, known in (((left == 0) & (depth <= before[0]), beginnings[0]), ((right == last) & (depth <= after), beginnings[1])):
            reaches &= depth >= 0
            keys[reaches] = known[depth[reaches]]
        return keys

    return pd.DataFrame({
        "depth": depth, "conv_id": least_between(conv_ids, left, right),
        "parent_conv_id": least_between(conv_ids, parent_left, parent_right),
        "n_convs": n_convs, "n_children": np.bincount(parent[child], minlength=len(at)), "n_leaves": leaves[right + 1] - leaves[left],
        "saved_chars": all_texts - once, "sequence_id": sequence_ids,
        "spans": spans(left, right, depth), "parent_spans": spans(parent_left, parent_right, depth - 1)})


def _up_to(values: np.ndarray) -> np.ndarray:
    """Sums of all values before each place."""
    return np.concatenate([[0], np.cumsum(values)])


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per node of the prefix trie: each different beginning of the conversations, the empty one included.

    ``sequences`` comes from the function of that name; a conversation in several rows counts as often. Columns:

    - ``depth``: turns of the beginning; ``conv_id``: the smallest conversation that starts with it;
    - ``parent_conv_id``: the same of the beginning without its last turn, null for the empty one;
    - ``n_convs``: conversations that start with it; ``n_children``: different next turns;
    - ``n_leaves``: beginnings below it, itself included, that nothing continues;
    - ``saved_chars``: characters that need not be stored again if each node at or below it keeps its last text once;
    - ``sequence_id``: what ``sequences`` calls the conversations that end here, null if none does.

    No conversations give no rows.
    """
    distinct = sequences.groupBy("sequence").agg(
        F.any_value("sequence_id").alias("sequence_id"), F.any_value("chars").alias("chars"), F.count(F.lit(1)).alias("n"),
        F.min("conv_id").alias("conv_id")).checkpoint()
    turns = distinct.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    blocks = distinct.repartitionByRange(max(1, math.ceil(turns / BLOCK_TURNS)), "sequence").withColumns(
        {"block": F.spark_partition_id(), "outside": F.lit(False)}).checkpoint()
    in_order = Window.orderBy("block")  # one row per block
    edges = blocks.groupBy("block").agg(F.min("sequence").alias("first"), F.max("sequence").alias("last")).select(
        "block", F.array(F.lag("last").over(in_order), F.lead("first").over(in_order)).alias("beside"))
    outside = edges.select("block", F.explode("beside").alias("sequence")).where("sequence is not null").withColumns({"outside": F.lit(True), "chars": F.array().cast("array<int>")})
    parts = blocks.unionByName(outside, allowMissingColumns=True).groupBy("block").applyInPandas(block_nodes, PARTS).checkpoint()

    numbers = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    spanning = parts.where("spans is not null").groupBy("spans").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *numbers, F.max("sequence_id").alias("sequence_id"),
        F.max("parent_spans").alias("parent_spans")).checkpoint()
    nodes = parts.where("spans is null").drop("spans").unionByName(spanning.drop("spans"), allowMissingColumns=True)
    parents = spanning.select(F.col("spans").alias("parent_spans"), F.col("conv_id").alias("spanning_parent"))
    return nodes.join(parents, "parent_spans", "left").select(
        "depth", "conv_id", F.when(F.col("depth") > 0, F.coalesce("spanning_parent", "parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_chars", "sequence_id")
