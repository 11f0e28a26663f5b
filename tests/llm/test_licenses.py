"""Licence detection against plain Python, on texts made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tagweave.llm import jobs
from tagweave.llm.license_rules import BASE_PHRASES, MENTION, NAMED, Rule, ordered_rules
from tagweave.llm.license_scan import outermost, with_licenses


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain(text: str | None) -> tuple:
    """Count the plain names word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    places = []
    for label, _, phrase in BASE_PHRASES:
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(parts)] == parts]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def write_documents(spark, folder: str, texts: list[str | None]) -> str:
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, line string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_plain_names_are_counted_and_placed(spark, scratch):
    draw = random.Random(5)
    pieces = [*"the CC by BY cc MIT mit License LICENSE apache Apache gnu general public license ñu é Ünder 漢字 x9".split(),
              "GNU General Public License", "CC-BY", "Apache\nLicense", "mit_license", "K"]
    texts = [draw.choice([" ", ", ", "\n"]).join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(300)]
    texts += [None, "", " .\n", "license", "MIT License", "cc by cc by cc by", "word " * 50_000 + "MIT license", *texts[:5]]
    rows = jobs.licensed_documents(spark, write_documents(spark, scratch, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:6] == plain(texts[row.doc_id])
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels) and 0 <= row.score <= 1


def test_notices_tags_and_texts_of_licences(spark, scratch):
    cases = {
        "Licensed under the Apache License, Version 2.0 (the \"License\");": "apache,apache-2.0",
        "// SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "This is distributed under the terms of the GNU Lesser General Public License v2.1.": "lgpl-2.1",
        "See https://opensource.org/licenses/MIT for details": "mit",
        "photo: CC BY-SA 4.0": "cc-by,cc-by-sa",
        "Redistributions of source code must retain the above copyright notice": "bsd",
        "Mit der Zeit kam auch der Rat.": "",
    }
    rows = jobs.licensed_documents(spark, write_documents(spark, scratch, list(cases))).collect()
    assert {list(cases)[r.doc_id]: r.labels for r in rows} == cases


def test_suppression_equals_comparing_all_pairs(spark):
    draw = random.Random(9)
    words = "a b c d".split()
    rules = [Rule(f"r{n}", draw.choice([MENTION, NAMED, 3]), words[n % 4], " ".join(
        [words[n % 4], *draw.choices(words, k=draw.randrange(4))])) for n in range(30)]
    texts = [" ".join(draw.choices(words, k=40)) for _ in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = with_licenses(frame, rules=rules).withColumn("labels", outermost(F.col("licenses"))["labels"])
    for row in found.collect():
        parts, hits = texts[row.doc_id].split(), []
        for number, rule in enumerate(rules):
            phrase = rule.pattern.split()
            at = 0
            while at <= len(parts) - len(phrase):
                match = parts[at:at + len(phrase)] == phrase
                if match:
                    hits.append((at, at + len(phrase) - 1, rule.priority, -number, rule.label))
                at += len(phrase) if match else 1
        kept = {h[4] for h in hits if not any(
            g != h and g[0] <= h[0] and g[1] >= h[1] and g[2] >= h[2] and (g[:2] != h[:2] or g[2:4] > h[2:4]) for g in hits)}
        assert len(row.licenses) == len(hits) and set(row.labels) == kept


def test_every_rule_holds_its_keyword_and_an_empty_table_has_no_rows(spark, scratch):
    rules = ordered_rules()
    assert len(rules) > 300
    for rule in rules:
        needed = rule.pattern
        for _ in range(3):  # take out what a match need not have
            needed = re.sub(r"\((?:\?:)?[^()]*\)\?|\w\?", "#", needed)
        assert re.search(rf"\b{rule.keyword}\b", needed), rule
    assert jobs.licensed_documents(spark, write_documents(spark, scratch, [])).collect() == []
