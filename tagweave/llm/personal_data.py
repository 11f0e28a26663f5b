"""Personal data in texts: certain spans by rule, further ones by boosted trees.

Base spans follow fixed patterns and are always reported: email addresses, IPv4
addresses, payment card numbers that pass the Luhn check and international phone
numbers.  Generators with a high recall propose further candidates, which may overlap:
written-out email addresses, phone numbers in national notation, other card-like digit
groups and IPv6 addresses.  Gradient-boosted trees score each from its format and the
words before it, and a threshold for each kind, calibrated on held-out examples, decides.
Of overlapping candidates the likeliest stays, and none replaces a base span.

There are no labelled spans to learn from, so the trees are fitted on examples written
from common notations of personal data and of what resembles it (dates, amounts,
versions, order numbers); see ``training_examples``.

Null and empty texts hold no spans.  Places are code points, the end exclusive.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.boosted_trees import BoostedTrees, fit_trees

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"
EXAMPLES = 6_000
PRECISION = 0.98

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile(r"[@0-9]|[\[(]at[\])]")

_WRITTEN_AT = re.compile(r" ?[\[(]at[\])] ?")
_WRITTEN_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]{1,63})+")
_NATIONAL = re.compile(r"\(?[0-9](?:[ ()./-]{0,3}[0-9]){6,14}(?![0-9])")
_IPV6 = re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){3,7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")

_HINTS = (re.compile(r"tel|phone|call|fax|mobil|ruf|numéro|llam", re.I), re.compile(r"mail|contact|write|kontakt", re.I),
          re.compile(r"card|visa|karte|carte|tarjeta|pay", re.I), re.compile(r"\bip|host|server|addr", re.I),
          re.compile(r"date|version|isbn|order|page|total|price|[$€£#]|\bv$|\bno\b", re.I))


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _byte(number: str) -> bool:
    number = number.lstrip("0") or "0"
    return len(number) < 4 and int(number) < 256


def _before(text: str, end: int, least: int) -> int:
    """Where the run of address characters that ends at ``end`` begins, not before ``least``."""
    while end > least and text[end - 1] in _LOCAL:
        end -= 1
    return end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = _before(text, at, done)
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """The certain spans, by kind and start."""
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_byte(p) for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def candidates(text: str) -> list[Span]:
    """Possible further spans; they may overlap."""
    found: list[Span] = []
    for at in _WRITTEN_AT.finditer(text):
        start, domain = _before(text, at.start(), 0), _WRITTEN_DOMAIN.match(text, at.end())
        if start < at.start() and domain:
            found.append(("email", start, domain.end()))
    found += [("ip", *m.span()) for m in _IPV6.finditer(text)]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 12 <= len(_digits(m[0])) <= 19]
    return found + [("phone", *m.span()) for m in _NATIONAL.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format of the span and what stands around it."""
    kind, start, end = span
    part = text[start:end]
    digits = _digits(part)
    runs = [len(r) for r in re.findall("[0-9]+", part)] or [0]
    near = text[max(0, start - 24):start]
    return [KINDS.index(kind), len(part), len(digits), len(runs), max(runs), runs[0], runs[-1], luhn(digits or "1"),
            digits.startswith("0"), len(set(digits)), *(part.count(c) for c in " -./(:"),
            start > 0 and text[start - 1].isalnum(), end < len(text) and text[end:end + 1].isalnum(),
            text[end:end + 1] in "%$€£", *(bool(hint.search(near)) for hint in _HINTS)]


def training_examples(n: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of ``n`` made-up spans in made-up text."""
    draw = random.Random(seed)
    # Notations with # for a digit and x for a hexadecimal one, and words that may stand before them.
    personal = {
        "phone": (["(0##) ###-####", "0## #######", "0##/########", "###-###-####", "(###) ###-####", "0# ## ## ## ##",
                   "0### ######", "6## ### ###"], ["tel", "phone", "call me at", "fax:", "mobile", "Rufnummer", "and", "the"]),
        "email": (["ann.lee (at) mail#.example.com", "info[at]example[dot]org", "jo#(at)example.net"], ["mail", "write to", "the", "of"]),
        "card": (["#### #### #### ####", "####-####-####-####"], ["card", "visa", "Karte", "pay with"]),
        "ip": (["xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx", "xxxx:x:x:x:xxxx:xxx"], ["host", "server", "from", "the"]),
    }
    harmless = {
        "phone": (["20##-##-##", "##.##.20##", "##/##/20##", "#########", "########", "##############", "#.###.###", "20## - 20##",
                   "### ### ###", "1# 2# 3# 4# 5#"], ["date", "version", "order", "the", "in", "total", "of", "page", "$", "and"]),
        "email": (["look (at) them.now", "be[at]it.so"], ["they", "we"]),
        "card": (["################", "############", "978-#-##-######-#", "## ## ## ## ## ## ##"], ["order", "isbn", "the", "and", "total"]),
        "ip": (["##:##:##:##", "1:2:3:4", "#:##:#:##"], ["at", "score", "date", "the"]),
    }
    rows, labels = [], []
    while len(rows) < n:
        label = draw.random() < 0.5
        kind = draw.choice(KINDS)
        forms, openings = (personal if label else harmless)[kind]
        span = re.sub("#", lambda _: draw.choice("0123456789"), draw.choice(forms))
        span = re.sub("x", lambda _: draw.choice("0123456789abcdef"), span) if kind == "ip" else span
        text = f"some words {draw.choice(openings)} "
        whole = text + span + draw.choice(["", " ", ".", ", and more"])
        found = next((c for c in candidates(whole) if c[0] == kind), None)
        if found:
            rows.append(features(whole, found))
            labels.append(label)
    return np.array(rows, dtype=float), np.array(labels, dtype=float)


@dataclass
class Finder:
    trees: BoostedTrees
    thresholds: np.ndarray  # by kind

    def spans(self, text: str | None) -> list[tuple[str, int, int, bool]]:
        """All spans by kind and start, and whether each is a base span."""
        if not text or not _SIGNS.search(text):
            return []
        base = base_spans(text)
        taken = sorted((start, end) for _, start, end in base)
        options = [c for c in dict.fromkeys(candidates(text)) if not _overlaps(taken, c)]
        added: list[Span] = []
        if options:
            chances = self.trees.predict(np.array([features(text, c) for c in options], dtype=float))
            likely = chances >= self.thresholds[[KINDS.index(c[0]) for c in options]]
            held: list[tuple[int, int]] = []
            for i in sorted(np.flatnonzero(likely), key=lambda i: (-chances[i], options[i][1:])):
                if not _overlaps(held, options[i]):
                    insort(held, options[i][1:])
                    added.append(options[i])
        found = [(*s, True) for s in base] + [(*s, False) for s in added]
        return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1:]))


def _overlaps(taken: list[tuple[int, int]], span: Span) -> bool:
    """Whether a span meets one of ``taken``, which are in order; base spans of two kinds may overlap."""
    at = bisect_left(taken, (span[2], 0))
    return any(end > span[1] for _, end in taken[max(0, at - 4):at])


def fit(examples: int = EXAMPLES) -> Finder:
    """Fit the trees on two thirds of the examples and calibrate thresholds on the rest."""
    x, y = training_examples(examples)
    cut = 2 * examples // 3
    trees = fit_trees(x[:cut], y[:cut])
    chances, held = trees.predict(x[cut:]), y[cut:]
    thresholds = np.ones(len(KINDS))
    for kind in range(len(KINDS)):
        own = x[cut:, 0] == kind
        for threshold in np.linspace(0.95, 0.5, 10):
            chosen = own & (chances >= threshold)
            if chosen.any() and held[chosen].mean() >= PRECISION:
                thresholds[kind] = threshold
    return Finder(trees, thresholds)


def personal_data(text: Column, finder: Finder) -> Column:
    """Array column of the spans of personal data in each text."""
    shared = SparkSession.active().sparkContext.broadcast(finder)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "base")
        return pd.Series([[dict(zip(names, s, strict=True)) for s in shared.value.spans(t)] for t in texts], dtype=object)

    return find(text)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; a null text stays null."""

    @F.pandas_udf("string")
    def cover(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_covered(t, s) for t, s in zip(texts, found, strict=True)], dtype=object)

    return cover(text, spans)


def _covered(text: str | None, spans) -> str | None:
    if text is None or spans is None or not len(spans):
        return text
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["end"] > at:
            parts += [text[at:max(at, span["start"])], f"[{span['kind']}]" if span["start"] >= at else ""]
            at = span["end"]
    return "".join([*parts, text[at:]])
