"""The prefix trie against a plain one, on conversations made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from touchline.llm import prefixes

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>, chars int"


def expected(conversations: list[tuple[int, list]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
    rows = []
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        rows.append((
            len(node), min(own)[0], min(members[node[:-1]])[0] if node else None, len(own),
            sum(len(other) == len(node) + 1 for other in below),
            sum(all(longer[:-1] != other for longer in members if longer) for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            any(length == len(node) for _, length in own)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block_turns", [500_000, 20])
def test_trie_equals_a_plain_one(spark, monkeypatch, block_turns):
    monkeypatch.setattr(prefixes, "BLOCK_TURNS", block_turns)
    pick = random.Random(5)
    turns = [("user", "a"), ("bot", "a"), ("user", "ab"), (None, "é🎉"), ("user", None), ("", "user")]
    rows = [(i, pick.choices(turns, k=pick.randint(0, 5))) for i in range(60)]
    rows += [(100, None), (101, [turns[0]] * 200), (102, [turns[0]] * 200), (7, rows[7][1]), (103, [("user", "long " * 5000)])]
    table = spark.createDataFrame([(*row, 0) for row in rows], CONVERSATIONS)
    sequences = prefixes.sequences(table)
    found = prefixes.prefix_trie(sequences).collect()
    assert sorted(((*row[:-1], row.sequence_id is not None) for row in found), key=str) == expected(rows)
    ends = {bytes(row.sequence_id): row.conv_id for row in sequences.collect()}
    assert {bytes(row.sequence_id) for row in found if row.sequence_id is not None} == set(ends)


def test_no_conversations_have_no_nodes(spark):
    assert prefixes.prefix_trie(prefixes.sequences(spark.createDataFrame([], CONVERSATIONS))).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, None), (1, 0, "user", "b"), (1, 0, "bot", "z"), (1, 0, "bot", "z"), (None, 0, "user", "x")]
    gathered = prefixes.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(row.conv_id, [tuple(turn) for turn in row.turns]) for row in gathered] == [
        (1, [("", ""), ("bot", "z"), ("bot", "z"), ("user", "b"), ("user", "c")])]
