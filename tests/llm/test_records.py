"""URL rules, WARC archives, personal data and toxicity on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagweave.llm import personal_data, toxicity, url_rules, warc

URLS = {
    "https://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://badexample.net/es/a": ("badexample.net", "/es/a", "net/es/", "block"),
    "http://example.com": ("example.com", "", None, None),
    "http://a.org?u=http://b.com/": ("a.org", "", None, None),
    "no scheme": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
    "x://" + "a." * 3000 + "net/fr/\n": ("a." * 3000 + "net", "/fr/\n", "net/fr/", "block"),
}
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
         ("net/fr/", "block")]


def test_longest_rule_decides(spark):
    rows = spark.createDataFrame([(u,) for u in URLS], "url string").select(
        "url", url_rules.url_host(F.col("url")).alias("host"), url_rules.url_path(F.col("url")).alias("path"))
    match = url_rules.match_rules(spark, RULES, F.col("host"), F.col("path"))
    got = rows.select("url", "host", "path", match.alias("m")).select("url", "host", "path", "m.rule", "m.verdict").collect()
    assert {r.url: tuple(r)[1:] for r in got} == URLS
    none = url_rules.match_rules(spark, [], F.col("host"), F.col("path"))
    assert rows.select(none.alias("m")).where("m.rule is not null").count() == 0


def test_equal_digests_are_told_apart(monkeypatch, tmp_path):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda _: 7)
    index = url_rules.RuleIndex(*url_rules.write_rule_index(RULES, str(tmp_path), "same"))
    assert index.match(["a.net", "example.org"], ["/fr/x", "/en/"]) == [("net/fr/", "block"), (None, None)]


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    draw = random.Random(3)
    big = draw.randbytes(3_000_000)  # more than a chunk
    payloads = [b"", b"", b"short", b"short", b"x" * 100, b"x" * 100, b"x" * 99, b"x" * 99, big, big, b"\r\n\r\nWARC/1.1\r\n" * 9]
    rows = [(100 - i, None if i % 4 == 0 else f"http://e.org/a b\n{i}", p) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "record_id long, url string, payload binary").repartition(3)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1000)
    uri = f"file://{tmp_path}/warc"
    archives = spark.createDataFrame(warc.write_archives(warc.mark_revisits(records), uri).toPandas())
    got: dict[int, list] = {}
    for row in sorted(warc.read_archives(archives, uri).collect(), key=lambda r: r.chunk_no):
        got.setdefault(row.record_id, []).append(row)
    smallest = {p: min(i for i, _, q in rows if q == p) for p in payloads}
    assert got.keys() == {i for i, _, _ in rows}
    for i, _, payload in rows:
        last = got[i][-1]
        assert (last.payload_bytes, last.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        if len(payload) >= 100 and smallest[payload] != i:
            assert (last.record_type, last.refers_to) == ("revisit", smallest[payload])
        else:
            assert (last.record_type, last.refers_to) == ("response", None)
            assert b"".join(bytes(r.data) for r in got[i]) == payload
            assert max(len(r.data) for r in got[i]) <= warc.CHUNK_BYTES
    assert warc.write_archives(warc.mark_revisits(records.limit(0)), uri).count() == 0


def test_base_spans_equal_plain_patterns():
    def digits(text: str) -> str:
        return re.sub("[^0-9]", "", text)

    def plain(text: str) -> list:
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(p) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                  if 13 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
        return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                        if 9 <= len(digits(m[0])) <= 15]

    draw = random.Random(8)
    for _ in range(20_000):
        text = "".join(draw.choices("ab1234.@-+ (9.50_", k=45))
        assert personal_data.base_spans(text) == plain(text)


def test_added_spans_and_redaction(spark):
    finder = personal_data.fit()
    x, y = personal_data.training_examples(2000, seed=99)
    assert ((finder.trees.predict(x) >= 0.5) == y).mean() > 0.95
    # Numbers and addresses made up for the test.
    texts = [None, "", "tel (030) 1234-5678 or +1 (212) 555-0101", "mail ann.lee (at) mail4.example.com", "on 2024-05-06", "0" * 6000 + ".1.2.3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("s", personal_data.personal_data(F.col("t"), finder))
    got = [r[0] for r in rows.select(personal_data.redact(F.col("t"), F.col("s"))).collect()]
    assert got == [None, "", "tel [phone] or [phone]", "mail [email]", "on 2024-05-06", "[ip]"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented words; toxic documents hold invented insults."""
    draw = random.Random(9)
    rows = []
    for i in range(600):
        words = draw.choices([f"word{chr(97 + j % 26)}{j}" for j in range(300)], k=60)
        toxic = i % 4 == 0
        for at in draw.sample(range(60), draw.randrange(2, 12) if toxic else 0):
            words[at] = draw.choice(["grubbel", "snorkfaced", "blargheads"])
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_severity_on_held_out_documents(spark, labelled):
    train, held = labelled.where("doc_id % 3 > 0"), labelled.where("doc_id % 3 = 0")
    model = toxicity.fit(labelled.drop("toxic"), train.select("doc_id", "toxic"))
    assert np.all(np.diff(model.thresholds) > 0)
    scored = held.select("toxic", toxicity.severity(F.col("text"), model).alias("s"), F.expr(
        "size(regexp_extract_all(text, '(grubbel|snorkfaced|blargheads)'))").alias("n")).collect()
    right = sum((r.s.toxicity >= toxicity.TOXIC) == bool(r.toxic) for r in scored)
    assert right >= 0.97 * len(scored)
    severe, mild = ([r.s.severity for r in scored if r.toxic and (r.n > 7) == many] for many in (True, False))
    assert np.mean(severe) > np.mean(mild)
    odd = spark.createDataFrame([(None,), ("",), ("..!",)], "t string").select(toxicity.severity(F.col("t"), model)["toxicity"])
    assert all(r[0] < toxicity.TOXIC for r in odd.collect())


def test_labels_of_one_kind_cannot_be_fitted(labelled):
    with pytest.raises(ValueError, match="toxic and harmless"):
        toxicity.fit(labelled.drop("toxic"), labelled.where("toxic = 0").select("doc_id", "toxic"))


def test_archives_keep_large_and_missing_ids(spark, tmp_path):
    text = b"x" * 200
    rows = [(2**53 + 1, "u", text), (2**53 + 3, "u", text), (None, "u", text), (None, "u", b"")]
    records = warc.mark_revisits(spark.createDataFrame(rows, "record_id long, url string, payload binary"))
    archives = spark.createDataFrame(warc.write_archives(records, f"file://{tmp_path}/warc").toPandas())
    got = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(archives, f"file://{tmp_path}").collect()}
    assert got == {(2**53 + 1, "response", None, 200), (2**53 + 3, "revisit", 2**53 + 1, 200), (None, "response", None, 200),
                   (None, "response", None, 0)}
