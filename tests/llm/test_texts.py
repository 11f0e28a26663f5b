"""Tokens, fingerprints, main text and quoted benchmark items on small made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagweave.llm import order_minhash, tokenizer
from tagweave.llm.benchmark_overlap import ItemIndex, normalise, quoted_items
from tagweave.llm.html_text import extract_main_text, main_text
from tagweave.llm.jobs import rank_file

ODD = [None, "", " ", "\n\n  x", "don't STOP <|endoftext|> now", "漢字かな " * 50, "naïve é\u0301 🙂\x00", "a" * 5000]


def test_blocks_give_the_tokens_of_the_whole_text():
    ranks = rank_file()
    whole, _ = tokenizer.load_encodings(ranks)
    draw = random.Random(2)
    for _ in range(200):
        text = "".join(draw.choices(["the", " ", "\n", "  ", "'ll", "9", "é", ".", "\u3000", "\x1c"], k=200))
        parts = [t for part, _ in tokenizer.blocks(text, 20) for t in whole.encode_ordinary(part)]
        assert parts == whole.encode_ordinary(text)
    for text in (" " * 90_000 + "x y", "a" + "\n" * 90_000, "b " * 90_000 + " " * 30_000 + "é"):
        ids = np.frombuffer(tokenizer.encode_text(text, ranks), "<u4").tolist()
        assert ids == whole.encode_ordinary(text)
    assert tokenizer.decode_ids(tokenizer.encode_text(" " * 2_000_000 + "x", ranks), ranks) == b" " * 2_000_000 + b"x"


def test_tokens_round_trip(spark):
    rows = spark.createDataFrame(list(enumerate(ODD)), "i int, text string")
    ids = tokenizer.encode(F.col("text"), rank_file(os.environ["TOKENIZER_DIR"]))
    got = rows.select("text", ids.alias("ids")).select(
        "text", tokenizer.token_count(F.col("ids")).alias("n"), tokenizer.decode(F.col("ids"), rank_file()).alias("raw")).collect()
    assert all(bytes(r.raw) == (r.text or "").encode() for r in got)
    assert [r.n for r in got][:2] == [0, 0]


def test_fingerprints_follow_order(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    text = draw.choices(words, k=600)
    halves = text[300:] + text[:300]
    shuffled = draw.sample(text, len(text))
    texts = [" ".join(t) for t in (text, text, text[:400] + draw.choices(words, k=200), halves, shuffled)] + [*ODD, "x " * 4000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select(
        "i", order_minhash.fingerprint(F.col("t")).alias("f"))
    first = rows.where("i = 0").select(F.col("f").alias("g"))
    near = dict(rows.join(F.broadcast(first)).select("i", order_minhash.likeness(F.col("f"), F.col("g"))).collect())
    assert near[0] == near[1] == 1
    assert near[2] > 0.2 and near[3] < 0.8 and near[4] < 0.05
    assert all(r.f for r in rows.collect())


def test_fingerprints_of_partly_unspaced_texts(spark):
    draw = random.Random(6)
    unspaced = "".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(900))  # made up for the test
    edited = unspaced[:600] + " ".join(draw.choices([f"w{i}" for i in range(3000)], k=60))
    a, b = (order_minhash.fingerprint(F.col(c)) for c in "ab")
    assert spark.createDataFrame([(unspaced, edited)], "a string, b string").select(order_minhash.likeness(a, b)).first()[0] > 0.2


def test_fingerprints_of_short_texts_follow_order(spark):
    draw = random.Random(7)
    rows = []
    for _ in range(50):
        sentences = [" ".join(f"w{draw.randrange(3000)}" for _ in range(10)) for _ in range(5)]
        rows.append((" ".join(sentences), " ".join(reversed(sentences))))
    a, b = (order_minhash.fingerprint(F.col(c)) for c in "ab")
    near = spark.createDataFrame(rows, "a string, b string").select(F.avg(order_minhash.likeness(a, b))).first()[0]
    assert near < 0.25


def test_next_rows_follow_descending_keys(spark):
    keys = random.Random(5).sample(range(10_000), 300)
    rows = spark.createDataFrame([(k, f"t{k}") for k in keys], "k long, text string").repartition(7)
    ordered = sorted(keys, reverse=True)
    expected = dict(zip(ordered, [f"t{k}" for k in [*ordered[1:], ordered[0]]], strict=True))
    assert {r.k: r.next_text for r in order_minhash.with_next(rows, "k", ["text"]).collect()} == expected
    assert order_minhash.with_next(rows.where(F.col("k") == keys[0]), "k", ["text"]).first().next_text == f"t{keys[0]}"
    assert order_minhash.with_next(rows.limit(0), "k", ["text"]).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
<nav><a href="/">Home</a></nav><div class="ad">Buy this, now.</div>%s<aside>More</aside><form>Name <input></form>
<div id="comments"><p>I like it, really, a lot.</p></div><footer>&copy; 2020</footer></body></html>"""


@pytest.mark.parametrize("article, text", [
    ("<article><h1>A &amp; B</h1><p>One  two,<br>three.<p>Fo<b>ur</b>.</article>", "A & B One two, three. Four."),
    ("<div><h2>Title</h2><p>A sentence, with marks.</p><p>Short.</p><p>Another sentence, rather long.</p></div>",
     "Title A sentence, with marks. Short. Another sentence, rather long."),
    ("<main><script>var a='<p>no</p>'</script><ul><li>x<li>y</ul></main>", "x y"),
])
def test_main_text(article, text):
    assert main_text(PAGE % article) == text


def test_main_text_of_odd_pages(spark):
    pages = [None, "", "<", "<p", "plain", "<p>a<p", "&lt;b&gt;", "<!-- x", "<a title='>", "<div>" * 500 + "deep"]
    got = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, h string").select(
        extract_main_text(F.col("h"))).collect()
    assert [r[0] for r in got] == ["", "", "<", "", "plain", "a", "<b>", "", "", "deep"]


def edit_distance(pattern: str, text: str) -> int:
    """Fewest edits from ``pattern`` to any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(pattern, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (letter != other)))
    return min(row)


def test_quoted_items_equal_brute_force():
    draw = random.Random(6)
    letters = "abcdefgh ij"
    items = [(i, "".join(draw.choices(letters, k=draw.randrange(60, 130)))) for i in range(8)]
    index = ItemIndex(items)
    for _ in range(60):
        item = draw.randrange(len(items))
        quote = list(index.texts[item])
        for _ in range(draw.randrange(12)):
            at = draw.randrange(len(quote))
            quote[at:at + draw.randrange(2)] = draw.choice(["", "x", "yz"[:1]])
        text = normalise("".join(draw.choices(letters, k=90)) + "".join(quote) + "".join(draw.choices(letters, k=50)))
        expected = {i: d for i, t in enumerate(index.texts) if (d := edit_distance(t, text)) <= index.edits[i]}
        assert {i: edits for i, _, _, edits in index.matches([text])[0]} == expected


def test_quoted_items_of_odd_rows(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital of France, my friend?"), (2, None), (3, "short"), (4, "")],
                                      "item_id long, text string")
    texts = [(None,), ("",), ("so: what  IS the\ncapital of France, my friend? Paris",), ("short",)]
    rows = spark.createDataFrame(texts, "text string")
    got = [[m.item_id for m in r[0]] for r in rows.select(quoted_items(F.col("text"), benchmark)).collect()]
    assert got == [[], [], [1], []]
    assert rows.select(F.size(quoted_items(F.col("text"), benchmark.limit(0)))).distinct().collect() == [(0,)]
