"""Conversation tries and repairs on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tagweave.llm import conversation_repair as R
from tagweave.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_trie_with_a_very_common_conversation(spark, partitions):
    """Most conversations are equal, so their nodes lie in many ranges; some are long, one has no turns."""
    draw = random.Random(1)
    paths = {c: ["a", "b", "c"] for c in range(300)}
    paths |= {c: [draw.choice("abé") for _ in range(draw.randrange(1, 6))] for c in range(300, 400)}
    paths |= {400: ["a"] * 120, 401: ["a"] * 119 + ["b"], 402: []}
    rows = [(c, n, "user", text, "clash") for c, path in paths.items() for n, text in enumerate(path)]
    members: dict[tuple, list[int]] = {}
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(c)
    inner = {node[:-1] for node in members if node}
    expected = set()
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        expected.add((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
            sum((len(members[n]) - 1) * len(n[-1].encode()) for n in below if n),
            digest([c for c in inside if len(paths[c]) == len(node)])))
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = spark.createDataFrame([(c,) for c in [*paths, None]], "conv_id long")
        got = [tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert len(got) == len(expected) and set(got) == expected


def test_trie_of_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "user", "hi", "x"), (2, None, "", "", "x"), (None, 0, "user", "hi", "x")]
    got = {tuple(r)[:6] for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 0, None, 2, 1, 1), (1, 1, 1, 2, 1, 1), (1, 2, 1, 1, 0, 1)}
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rules_do_not_change_repairs():
    draw = random.Random(2)
    rules = ["ua", "-u", chr(R.FIRST_RULE) * 2, chr(R.FIRST_RULE + 2) + chr(R.FIRST_RULE + 1)]
    plain, compressed = R.Repairer([]), R.Repairer(rules)
    words = ["", "ua" * 200, "s", "x", "-" * 50] + ["".join(draw.choices(R.TURNS + "uaua", k=draw.randrange(30))) for _ in range(400)]
    for word in words:
        assert plain.repair(word) == compressed.repair(word)


def test_repaired_turns_and_odd_rows(spark):
    rows = [(1, 0, "user", "Hi.", "x"), (1, 1, "user", "Still there?", "x"), (1, 5, "assistant", "Yes", "x"), (1, 5, "assistant", "Yes", "x"),
            (2, None, None, None, "x"), (3, 0, "system", "Be kind.", "x"), (3, 1, "user", "Ok.", "x"), (3, 2, "assistant", "Good!", "x"),
            (None, 0, "user", "Hi.", "x")]
    turns = spark.createDataFrame(rows, SCHEMA)
    repairs = R.repair_conversations(turns, spark.createDataFrame([(1,), (2,), (3,), (4,)], "conv_id long"))
    got = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    assert got[2] == (0, 1, 0, 0, 0, 4, "D") and got[3] == (0, 0, 0, 0, 0, 0, "KKK") and got[4] == (0, 0, 0, 0, 0, 0, "")
    assert got[1] == (3, 0, 1, 1, 2, 10, "KIKKD")
    lines: dict[int, list] = {}
    for r in R.repaired_turns(turns, repairs).orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    assert lines[3] == [("system", "Be kind."), ("user", "Ok."), ("assistant", "Good!")] and 2 not in lines
    assert lines[1] == [("user", "Hi."), ("assistant", ""), ("user", "Still there?"), ("assistant", "Yes")]
    assert R.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
