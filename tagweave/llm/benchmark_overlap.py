"""Finding benchmark items quoted in documents, with small edits.

Text is lower-cased and every run of white space counts as one space.  An item of m
characters quoted with at most e edits shares at least ``m - q + 1 - e * q`` of its q-grams
with the document, and their diagonals (place in the document minus place in the item) lie
within e of each other.  So shared q-grams are counted in overlapping diagonal bands, only
bands that reach that bound are kept, and a banded alignment of the item against
that stretch of the document decides.

The items' q-grams are broadcast.  ``benchmark_blocks`` splits a large benchmark into
blocks of at most ``BLOCK_CHARS`` characters, and documents are searched for one block
after the other, so what is broadcast at once has a fixed bound.

Null and empty texts hold no item; null items and items of fewer than ``q`` characters are
never found, since they would fit anywhere.  Items with equal texts are all reported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 10
EDIT_PERCENT = 8
BLOCK_CHARS = 4_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20
CHUNK_CHARS = 400_000
MATCHES = "array<struct<item_id: long, start: int, end: int, edits: int>>"


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)


def grams(codes: np.ndarray) -> np.ndarray:
    """Hash of the ``Q`` characters from each place on, joined from shorter runs."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    runs, width, done, at = codes + np.uint64(1), 1, None, 0
    rest = Q
    while rest:
        if rest & 1:
            part = runs[at:]
            done = part if done is None else done[:len(part)] * pow_base(width) + part[:len(done)]
            at += width
        rest >>= 1
        if rest:
            runs = runs[:-width] * pow_base(width) + runs[width:]
            width *= 2
    done = done[:len(codes) - Q + 1]
    return (done ^ (done >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def pow_base(n: int) -> np.uint64:
    return np.uint64(pow(int(BASE), n, 1 << 64))


class ItemIndex:
    """The q-grams of a block of items, sorted for lookup."""

    def __init__(self, items: Sequence[tuple[int, str]]):
        self.ids = [item for item, _ in items]
        self.texts = [normalise(text) for _, text in items]
        sizes = np.array([len(t) for t in self.texts], dtype=np.int64)
        # The most edits for which the items still must share a q-gram.
        self.edits = np.maximum(0, np.minimum(sizes * EDIT_PERCENT // 100, (sizes - Q) // Q))
        self.least = sizes - Q + 1 - self.edits * Q
        self.width = np.maximum(16, self.edits + 1)
        all_grams = [grams(code_points(t)) for t in self.texts]
        keys = np.concatenate([*all_grams, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(items)), [len(g) for g in all_grams])
        place = np.concatenate([*(np.arange(len(g)) for g in all_grams), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner, self.place = keys[order], owner[order], place[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[keys >> np.uint64(64 - FILTER_BITS)] = True

    def shared(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in the text, item, place in the item) of each shared q-gram."""
        at = np.flatnonzero(self.filter[found >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.keys, found[at], side) for side in ("left", "right"))
        times = high - low
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(at, times), self.owner[entry], self.place[entry]

    def bands(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """(text, item, first diagonal) of each band with enough shared q-grams."""
        if not len(self.keys) or not texts:
            return
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        place, item, within = self.shared(grams(code_points("\0".join(texts))))
        text = np.searchsorted(starts, place, side="right") - 1
        diagonal = place - starts[text] - within + (1 << 20)
        band = diagonal // self.width[item]
        # A band reaches e diagonals into the next one.
        also = diagonal % self.width[item] < self.edits[item]
        rows = np.concatenate([np.stack([text, item, band]), np.stack([text, item, band - 1])[:, also]], axis=1)
        if not rows.shape[1]:
            return
        rows = rows[:, np.lexsort(rows[::-1])]
        firsts = np.flatnonzero(np.any(np.diff(rows, axis=1, prepend=-1) != 0, axis=0))
        counts = np.diff(firsts, append=rows.shape[1])
        for text_no, item_no, band_no in rows[:, firsts[counts >= self.least[rows[1, firsts]]]].T.tolist():
            yield text_no, item_no, band_no * int(self.width[item_no]) - (1 << 20)

    def matches(self, texts: Sequence[str]) -> list[list[tuple[int, int, int, int]]]:
        """The items in each normalised text as (item id, start, end, edits), best place only."""
        best: list[dict[int, tuple[int, int, int]]] = [{} for _ in texts]
        for text_no, item, low in self.bands(texts):
            known = best[text_no].get(item)
            if known and not known[0]:
                continue
            found = self.align(texts[text_no], item, low)
            if found and (not known or found < known):
                best[text_no][item] = found
        return [[(self.ids[i], start, end, edits) for i, (edits, start, end) in sorted(b.items())] for b in best]

    def align(self, text: str, item: int, low: int) -> tuple[int, int, int] | None:
        """Fewest edits, start and end of the item on diagonals from ``low`` on, within its budget."""
        pattern, budget = self.texts[item], int(self.edits[item])
        first, last = max(0, low), low + int(self.width[item]) + 2 * budget + len(pattern)
        exact = text.find(pattern, first, last)
        if exact >= 0:
            return 0, exact, exact + len(pattern)
        if not budget:
            return None
        low -= budget
        diagonals = np.arange(low, low + int(self.width[item]) + 3 * budget + 1)
        letters = np.full(len(diagonals) + len(pattern) + 1, -1, dtype=np.int64)
        inside = text[max(0, low):low + len(letters)]
        letters[max(0, -low):max(0, -low) + len(inside)] = code_points(inside)
        steps = np.arange(len(diagonals))
        cost, start = np.zeros(len(diagonals), np.int64), diagonals.copy()
        cost[(diagonals < 0) | (diagonals > len(text))] = len(pattern)
        for j, letter in enumerate(code_points(pattern).astype(np.int64).tolist()):
            step = cost + (letters[j:j + len(diagonals)] != letter)
            skipped = np.append(cost[1:] + 1, len(pattern))  # the item's letter is missing in the text
            start = np.where(skipped < step, np.append(start[1:], 0), start)
            step = np.minimum(step, skipped)
            slack = (step - steps) * len(steps) + steps  # extra letters in the text move to later diagonals
            origin = np.minimum.accumulate(slack) % len(steps)
            cost, start = step[origin] + steps - origin, start[origin]
            if cost.min() > budget:
                return None
        at = int(np.argmin(cost))
        end = int(diagonals[at]) + len(pattern)
        return (int(cost[at]), int(start[at]), end) if end <= len(text) else None


def benchmark_blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col(key).cast("long"), F.col(text)).where(F.length(F.trim(text)) >= Q).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(text: Column, index: Broadcast) -> Column:
    @F.pandas_udf(MATCHES)
    def search(texts: pd.Series) -> pd.Series:
        out: list = []
        held: list[str] = []
        size = 0
        for value in texts:
            held.append(normalise(value))
            size += len(held[-1])
            if size >= CHUNK_CHARS:
                out += index.value.matches(held)
                held, size = [], 0
        out += index.value.matches(held)
        names = ("item_id", "start", "end", "edits")
        return pd.Series([[dict(zip(names, m, strict=True)) for m in row] for row in out], dtype=object)

    return search(text)


def quoted_items(text: Column, benchmark: DataFrame, key: str = "item_id", item_text: str = "text") -> Column:
    """Array column of the benchmark items that each text quotes.

    ``start`` and ``end`` are places in the normalised text, the end exclusive.
    """
    share = benchmark.sparkSession.sparkContext.broadcast
    found = [_search(text, share(ItemIndex(block))) for block in benchmark_blocks(benchmark, key, item_text)]
    return F.concat(*found) if found else F.array().cast(MATCHES)
