"""Near duplicates and repeated lines against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import without_near_duplicates, without_repeated_lines
from tagweave.operators.components import connected_components
from tagweave.llm.line_dedup import drop_repeated_lines
from tagweave.llm.near_duplicates import MINIMA, bit_planes, minima, near_duplicates

SCHEMA = "doc_id long, text string, id string"


def varied_texts(seed: int, width: int) -> list[tuple[int, str | None, str]]:
    """Words drawn at random, and copies of earlier texts with some words changed."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = []
    for _ in range(160):
        if texts and draw.random() < 0.6:
            copy = (draw.choice(texts[-25:]) or "").split(" ")
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(draw.choices(words, k=draw.randrange(width, 90))))
    odd = [None, "", " \n\t", "one", "ONE", "two words", "w1 " * 3000]
    rows = list(enumerate([*texts, *odd, *odd]))
    return [(7 * i, t, "clash") for i, t in rows]


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def alike(a: frozenset, b: frozenset) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def test_near_duplicates_equal_brute_force(spark):
    rows = varied_texts(3, 30)
    sets = {i: shingles(t, 4) for i, t, _ in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                low = min(component[a], component[b])
                if component[a] != component[b] and alike(sets[a], sets[b]):
                    component[a] = component[b] = low
                    changed = True
    expected = {(i, len(sets[i]), component[i], component[i] == i) for i in sets}
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=4).collect()
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(rows)


def test_signatures_of_unequal_shingles_agree_by_chance():
    for other in (5, 6, 9):
        a, b = bit_planes(minima(np.array([1, other], dtype=np.uint64), np.array([0, 1])))
        agree = MINIMA - sum(np.bitwise_count(((a[i] ^ b[i]) | (a[i + 2] ^ b[i + 2])).view(np.uint64)) for i in (0, 1))
        assert 0.1 * MINIMA < agree < 0.4 * MINIMA


def test_documents_without_an_id(spark):
    draw = random.Random(8)
    one, two, three = (" ".join(draw.choices([f"w{i}" for i in range(400)], k=60)) for _ in range(3))
    rows = [(5, one), (None, one), (3, one), (None, one + " more"), (None, two), (None, two), (None, three), (8, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    got = near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    assert Counter(map(tuple, got)) == Counter({
        (3, 3, True): 1, (5, 3, False): 1, (None, 3, False): 2, (None, None, True): 3, (None, None, False): 1, (8, 8, True): 1})
    kept = without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(3, one), (None, two), (None, three), (8, None), (None, None)])


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_lines_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tagweave.llm.line_dedup.COMMON", 3)  # so that common tokens go both ways
    lines = [t for _, t, _ in varied_texts(5, 5) if t is not None]
    draw = random.Random(1)
    docs = [(i, "\n".join(draw.choices(lines, k=draw.randrange(1, 7))), "clash") for i in range(60)]
    docs += [(90, None, "clash"), (91, "", "clash"), (92, "\n\n", "clash")]
    expected, seen = {}, []
    for doc_id, text, _ in docs:
        kept = []
        for line in (text or "").split("\n"):
            tokens = frozenset(line.lower().split())
            compared = len(tokens) >= 5 or len("".join(line.split())) >= 40
            if not compared or not any(alike(tokens, s) for s in seen):
                kept.append(line)
            if compared:
                seen.append(tokens)
        expected[doc_id] = None if text is None else "\n".join(kept)
    result = drop_repeated_lines(spark.createDataFrame(docs, SCHEMA))
    assert result.columns == ["doc_id", "text", "id"]
    assert {r.doc_id: r.text for r in result.collect()} == expected


def test_repeated_lines_without_spaces(spark):
    draw = random.Random(2)
    one, two = ("".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(60)) for _ in range(2))  # made up for the test
    texts = [one, f"{two}\n\u662f\u7684", f"{one}\n\u662f\u7684", f"x {one[:30]}\u3042{one[31:]}", one[:30] + two[:30], "ab" * 30, "ab" * 30]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [one, texts[1], "\u662f\u7684", "", texts[4], "ab" * 30, ""]


@pytest.mark.parametrize("operator", [near_duplicates, drop_repeated_lines])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_ids_do_not_fail(spark):
    rows = spark.createDataFrame([(1, "a b c d e f g", "x")] * 3, SCHEMA)
    assert near_duplicates(rows).where("kept").count() == 3
    assert drop_repeated_lines(rows).select(F.max("text")).first()[0] == "a b c d e f g"


def test_lines_of_documents_that_share_an_id_or_have_none(spark):
    draw = random.Random(4)
    one, two, three = (" ".join(draw.choices([f"w{i}" for i in range(400)], k=20)) for _ in range(3))
    rows = [(1, one), (7, f"{one}\n{two}"), (7, f"{two}\n{three}"), (None, f"{three}\nhi"), (None, one)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, row_id string")
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns
    lines = Counter(line for r in got.collect() for line in r.text.split("\n") if line)
    assert lines == Counter([one, two, three, "hi"])


def test_pipeline_stages_with_clashing_columns_and_repeated_rows(spark):
    draw = random.Random(6)
    one, two = ("\n\n".join(" ".join(draw.choices([f"w{i}" for i in range(400)], k=20)) for _ in range(2)) for _ in range(2))
    schema = "doc_id long, text string, n_chars long, row_id string, removed_lines string"
    docs = spark.createDataFrame([(i, t, len(t), "a", "b") for i, t in ((1, one), (2, one), (3, two), (3, two))], schema)
    cleaned = without_repeated_lines(spark, docs, "")
    assert cleaned.columns == docs.columns and Counter(r.text for r in cleaned.collect()) == Counter([one, two])
    kept = without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]
