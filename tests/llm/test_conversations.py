"""Prefix tree and repair of conversations against plain Python versions. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools

import pytest
from pyspark.sql import functions as F

from quarry.llm import prefixes, repair

SCHEMA = "conv_id long, turn long, role string, text string, depth int, cost int"


def turns_of(spark, conversations):
    """Rows of conversations (lists of role and text), each with two columns whose names clash."""
    return spark.createDataFrame([(conv_id, place, role, text, 7, 7) for conv_id, turns in conversations.items()
                                  for place, (role, text) in enumerate(turns)], SCHEMA)


def plain_tree(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        turns = [(role or "", text or "") for role, text in turns]
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv_id, depth == len(turns)))
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(map(str, sorted(i for i, last in ids if last)))
        parent = min(i for i, _ in members[path[:-1]]) if path else None
        rows.add((min(i for i, _ in ids), len(path), parent, len(ids), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_turns", [500_000, 12])
def test_prefix_tree_equals_a_plain_count(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefixes, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefixes, "PIECE_IDS", 5)
    openings = [[("system", "be brief"), ("user", "hi")], [("user", "hi")], [("user", None)], []]
    conversations = {i: openings[i % 4] + [("assistant", "é" * (i % 3))] * (i % 5) for i in range(60)}
    conversations |= {100 + i: openings[0] for i in range(30)} | {200: [("user", str(i)) for i in range(40)]}
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = prefixes.prefix_tree(turns_of(spark, conversations), ids).collect()
    assert len(got) == len({tuple(row) for row in got})
    assert {tuple(row) for row in got} == plain_tree(conversations)


def test_prefix_tree_of_odd_rows(spark):
    turns = turns_of(spark, {1: [("user", "a")], None: [("user", "a"), (None, None)]})
    rows = {(row["depth"], row["conv_id"], row["n_convs"]) for row in prefixes.prefix_tree(turns).collect()}
    assert rows == {(0, 1, 2), (1, 1, 2), (2, None, 1)}
    assert prefixes.prefix_tree(turns.limit(0)).count() == 0


def plain_repair(roles, faults):
    """Cost and letters of the cheapest edits by a search in order of both."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, place, last = heapq.heappop(heap)
        if (place, last) in done:
            continue
        done.add((place, last))
        if place == len(roles) and last in ("", "a"):
            return cost, letters
        ways = [(cost + 2, letters + "I", place, role) for role in "ua" if role in follows[last]]
        if place < len(roles):
            ways.append((cost + 3, letters + "D", place + 1, last))
            if faults[place] in ".t":
                left = cost + (faults[place] == "t")
                ways += [(left + 2, letters + "R", place + 1, role) for role in "ua" if role in follows[last]]
                if roles[place] in follows[last]:
                    ways.append((left, letters + "K", place + 1, roles[place]))
        for way in ways:
            heapq.heappush(heap, way)


def test_edits_equal_a_search_of_all_ways():
    cases = [("".join(roles), "".join(faults)) for n in range(4) for roles in itertools.product("suax", repeat=n)
             for faults in itertools.product(".tb", repeat=n)] + [("uas" * 30, ".td" * 30), ("ss" + "au" * 70, "." * 142)]
    got = repair.least_edits([roles for roles, _ in cases], [faults for _, faults in cases])
    for case, (cost, letters, _) in zip(cases, got):
        assert (cost, letters) == plain_repair(*case), case


def test_repaired_turns_and_faults(spark):
    conversations = {
        1: [("user", "Hi."), ("assistant", "Yes."), ("assistant", "Yes."), ("user", "cut off"), ("assistant", " \n")],
        2: [("system", "Be brief."), ("user", "Why?")], 3: [(None, "lost!"), ("user", None)]}
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,)], "conv_id long")
    rows = {row["conv_id"]: row for row in repair.repair_conversations(turns_of(spark, conversations), ids).collect()}
    says = lambda i: [(turn["role"], turn["text"]) for turn in rows[i]["repaired"]]
    assert (rows[1]["blank"], rows[1]["duplicate"], rows[1]["truncated"], rows[1]["illegal"]) == (1, 1, 1, 1)
    assert (rows[1]["cost"], rows[1]["audit"]) == (9, "KKDDD")
    assert says(1) == [("user", "Hi."), ("assistant", "Yes.")]
    assert (rows[2]["audit"], says(2)) == ("KKI", [*conversations[2], ("assistant", "")])
    assert len(says(3)) % 2 == 0 and rows[3]["blank"] == 1
    assert tuple(rows[4])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    gone = turns_of(spark, {1: [("user", "a.")] * 5}).filter(F.col("turn").isin(0, 4))
    assert repair.repair_conversations(gone).first()["gaps"] == 3
    assert repair.repair_conversations(gone.limit(0)).count() == 0
