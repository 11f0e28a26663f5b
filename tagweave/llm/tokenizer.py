"""Byte-level BPE encoding and decoding with a local rank file.

``encode`` turns a text column into packed token ids (little-endian unsigned 32-bit
integers, the usual layout of training shards); ``decode`` turns packed ids back into
the raw bytes.  Null texts encode to no tokens.  Strings that look like special tokens
are ordinary text.

Long texts are cut into blocks before a space or line feed that follows a
non-space character.  No match of the split pattern contains such a position, so the
tokens are those of the whole text, while the memory of one call stays bounded.  Very
long runs of white space, on which the pattern's lookahead would exhaust the regular
expression engine's stack, are encoded as the single pieces that the pattern makes of
them.
"""

from __future__ import annotations

import base64
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 100_000

# Characters 1C to 1F are white space to Python but not to the split pattern.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{20000,}")


@lru_cache(maxsize=4)
def load_encodings(rank_file: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding of a rank file, and one that treats any text as a single piece."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    return split, whole


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[tuple[str, bool]]:
    """Parts of ``text`` that can be encoded apart, and whether each is one piece."""
    if len(text) <= size:
        yield text, False
        return
    start = 0
    for run in _LONG_SPACE.finditer(text):
        # Before a non-space character, the last white space goes with what follows.
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield from ((part, False) for part in _cut(text[start:run.start()], size))
        yield text[run.start():end], True
        start = end
    yield from ((part, False) for part in _cut(text[start:], size))


def _cut(text: str, size: int) -> Iterator[str]:
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str | None, rank_file: str) -> bytes:
    split, whole = load_encodings(rank_file)
    ids = array("I")
    for part, single in blocks(text or ""):
        ids.extend((whole if single else split).encode_ordinary(part))
    return _little_endian(ids).tobytes()


def decode_ids(packed: bytes, rank_file: str) -> bytes:
    ids = array("I")
    ids.frombytes(packed)
    return load_encodings(rank_file)[0].decode_bytes(_little_endian(ids).tolist())


def _little_endian(ids: array) -> array:
    if sys.byteorder == "big":
        ids.byteswap()
    return ids


def encode(text: Column, rank_file: str) -> Column:
    """Binary column of the packed token ids of each text."""

    @F.pandas_udf("binary")
    def packed_ids(texts: pd.Series) -> pd.Series:
        return pd.Series([encode_text(t, rank_file) for t in texts], dtype=object)

    return packed_ids(text)


def decode(ids: Column, rank_file: str) -> Column:
    """Binary column of the bytes that packed token ids stand for; null stays null."""

    @F.pandas_udf("binary")
    def raw_bytes(packed: pd.Series) -> pd.Series:
        return pd.Series([None if p is None else decode_ids(p, rank_file) for p in packed], dtype=object)

    return raw_bytes(ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
