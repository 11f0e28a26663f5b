"""Vectorised hashing of the words of many texts.

A word is a run of bytes other than space and the control characters 09 to 0D; A to Z
count as lower case.  Every word gets a 64-bit hash that is the same in each process.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
PIECE = 1 << 18

# Keeps the first n bytes of a little-endian 64-bit value.
FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _piece_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    space = np.ones(len(data) + 2, dtype=bool)
    np.take(SPACE, data, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Words are read eight bytes at a time, at any offset.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    hashes = left.astype(np.uint64)
    rows: np.ndarray | slice = slice(None)
    at = starts
    while len(at):
        value = eight[at] & FIRST[np.minimum(left, 8)]
        hashes[rows] = mix(hashes[rows] * BASE + value)
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes, starts


def words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of each word of UTF-8 ``data``, in order.

    Long data is taken in pieces that end at white space, so that memory stays near
    a few bytes for each byte of text.
    """
    data = np.frombuffer(data.translate(LOWER), dtype=np.uint8)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and not (space := np.flatnonzero(SPACE[data[end:end + PIECE]])).size:
            end = min(end + PIECE, len(data))
        end += int(space[0]) if end < len(data) else 0
        found, offsets = _piece_words(data[at:end])
        hashes.append(found)
        starts.append(offsets + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def groups(texts: Sequence[str | None], size: int = 1 << 19) -> Iterator[tuple[int, int, list[bytes]]]:
    """Runs of texts (first, end, UTF-8 bytes) of about ``size`` bytes; null is empty."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "surrogatepass"))
        total += len(held[-1])
        if total >= size or i + 1 == len(texts):
            yield first, i + 1, held
            first, held, total = i + 1, [], 0


def words_by_text(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and where each text's words end."""
    hashes, starts = words(b"\n".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, ends)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending; sorting is faster here than numpy's hash table."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of ``n`` consecutive words, ascending; fewer words are one shingle."""
    if not len(hashes):
        return hashes
    width = min(n, len(hashes))
    count = len(hashes) - width + 1
    joined = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        joined = joined * BASE + hashes[i:i + count]
    return distinct(mix(joined))
