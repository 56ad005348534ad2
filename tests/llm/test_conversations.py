"""The trie of conversations against one built turn by turn.  All chat turns
are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from salesmart.llm.conversations import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, x int"


def plain(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for path, convs in members.items():
        under = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(path))
        rows.add((
            convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), sum(p[:-1] == path for p in members if p),
            sum(p not in parents for p in under), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def rows_of(talks):
    return [(c, at, role, text, "d", 1) for c, turns in talks.items() for at, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("block", [1, 3, 8])
def test_random_conversations(spark, block):
    r = random.Random(block)
    talks = {c: [(r.choice("ua"), r.choice(["hé", "", "no"])) for _ in range(r.randint(1, 9))] for c in range(0, 9000, 60)}
    talks |= {c: [("u", "same")] * 12 for c in range(10_000, 30_000, 500)}
    talks[7] = [("u", "same")] * 11 + [("a", "other")] + [("u", "x" * 1000)] * 40
    r.shuffle(rows := rows_of(talks))
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), block_turns=block).collect()
    assert {tuple(x) for x in found} == plain(talks) and len(found) == len(plain(talks))


def test_odd_turns(spark):
    rows = [(1, 5, None, None, "d", 1), (1, None, "u", "first", "d", 1), (2, 1, "u", "first", "d", 1), (2, 2, "", "", "d", 1), (2, 2, "", "", "d", 1), (None, 1, "u", "x", "d", 1)]
    more = spark.createDataFrame([(2,), (9,), (None,)], "conv_id long")
    talks = {1: [("u", "first"), ("", "")], 2: [("u", "first"), ("", ""), ("", "")], 9: []}
    assert {tuple(x) for x in conversation_trie(spark.createDataFrame(rows, SCHEMA), more).collect()} == plain(talks)


def test_no_conversation(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
