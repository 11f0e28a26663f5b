"""Removal of repeated lines by an exact set-similarity join.

A line's tokens are its distinct words; text in scripts that put no spaces between words
counts as its runs of three characters.  The tokens of each line are ordered from rare to
common.  Of two lines of Jaccard similarity t or more (0.8 at least), few tokens differ, and each of them
parts at most two neighbours in that order; so both lines share two neighbouring tokens within
their first ``floor(2 * (1 - t) * size) + 1`` neighbours (prefix filter).  Pairs of tokens are
shared by far fewer lines than single ones.  Lines that share one are kept as candidates only if their sizes
(length filter), the places of the shared tokens (positional filter) and 64-bit parity maps
of the two sets allow the similarity, and are verified on the full token sets, which are read again for
candidates only.  Every line that resembles an earlier one, by document id and then line
number, is removed; the first of each group of copies stays.

Rarity comes from a table of 2**20 counters over hashes of all words of all documents.  Any
common order keeps the filters exact, so collisions between counters cost speed, not
results.  Equal token sets are one class and are compared once.  Each class is first verified against its likeliest
earlier candidate, and against the others only if that fails.  Where many classes share two neighbouring tokens,
only the earliest of them is a candidate at first, which settles groups of near copies without expanding them
into pairs; what remains is compared with all earlier classes.

Lines of fewer than ``min_tokens`` distinct tokens and fewer than ``min_chars`` characters
besides white space always stay: repeating "Yes." is not copying.  A null text stays null, and an empty one
empty.  Documents without an id, or whose ids repeat, count as documents of their own that come after
all others.  All columns are kept.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.llm.rows import free_name, with_row_ids
from tagweave.llm.wordhash import BASE, distinct, groups, mix, words
from tagweave.sources.storage import run_dir, write_and_release

COUNTER_BITS = 20
COUNTERS, BLOCK = 1 << COUNTER_BITS, 1 << 8
MARKS, PART = 1 << 26, 1 << 15  # bits that mark wanted lines, in parts as large as Spark's bitmaps
LINE_BITS, RANK_BITS, HASH_BITS = 20, 8, 36
COMMON = 64  # classes sharing two neighbours, beyond which the earliest class is tried first
RUN = 3  # characters to a token in scripts without spaces
# The first two UTF-8 bytes of their characters: Thai to Tibetan, Burmese, Khmer, Chinese and Japanese.
UNSPACED = np.zeros(1 << 16, dtype=bool)
for _first, _last in ((0xE0B8, 0xE0BF), (0xE180, 0xE181), (0xE19E, 0xE19F), (0xE2BA, 0xE2BF), (0xE380, 0xE9BF),
                      (0xEFBC, 0xEFBE), (0xF0A0, 0xF0B3)):
    UNSPACED[_first:_last + 1] = True
LINE_COLUMNS = "id long, line int, size int, digest0 long, digest1 long, parity long, skipped int, prefix binary"


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def tokens_in_order(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of each token of UTF-8 ``data``, repeated ones included."""
    raw = np.frombuffer(data, dtype=np.uint8)
    at = np.flatnonzero(raw >= 0xE0)
    at = at[UNSPACED[raw[at].astype(np.int64) << 8 | raw[at + 1]]]
    if not len(at):
        return words(data)
    ends = at + 3 + (raw[at] >= 0xF0)
    others, codes = raw.copy(), np.zeros(len(at), dtype=np.uint64)
    for i in range(4):
        inside = at + i < ends
        codes[inside] = codes[inside] << np.uint64(8) | raw[at[inside] + i]
        others[at[inside] + i] = 0x20
    adjacent = np.append(at[1:] == ends[:-1], False)
    joined, hashes = np.ones(len(at), dtype=bool), codes
    for i in range(1, RUN):
        joined = joined & np.roll(adjacent, 1 - i)
        hashes = mix(hashes * BASE + np.where(joined, np.roll(codes, -i), np.uint64(0)))
    found, starts = words(others.tobytes())
    starts = np.concatenate([starts, at])
    order = np.argsort(starts, kind="stable")
    return np.concatenate([found, hashes])[order], starts[order]


def rarity_ranks(documents: DataFrame, text: str) -> np.ndarray:
    """For each counter, the rounded logarithm of how many words fall to it (0: at most one)."""

    def blocks(numbers: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), pa.array([t.tobytes() for t in totals], pa.binary())],
                                          ["block", "totals"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, _, texts in groups(batch.column(0).to_pylist()):
                np.add.at(totals, _counter(tokens_in_order(b"\n".join(texts))[0]), 1)
        totals = totals.reshape(-1, BLOCK)
        used = np.flatnonzero(totals.any(axis=1))
        yield blocks(used, totals[used])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, totals in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(totals, dtype=np.int64)
        if sums:
            n = np.stack(list(sums.values()))
            yield blocks(np.array(list(sums)), np.minimum(np.ceil(8 * np.log2(np.maximum(n, 1))), 255).astype(np.uint8))

    schema = "block int, totals binary"
    counts = documents.select(F.col(text).alias("text")).mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    ranks = np.zeros((COUNTERS // BLOCK, BLOCK), dtype=np.uint8)  # the size of the table bounds what reaches the driver
    for block, row in counts.collect():
        ranks[block] = np.frombuffer(row, dtype=np.uint8)
    return ranks.ravel()


def neighbours_compared(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many pairs of neighbouring tokens, from the rarest on, hold one that any similar line shares."""
    return np.minimum(2 * (100 - percent) * sizes // 100 + 1, sizes - 1)


def line_sets(texts: list[bytes], ranks: np.ndarray, min_tokens: int, min_chars: int,
              percent: int) -> Iterator[dict[str, np.ndarray]]:
    """Token sets of the lines of ``texts``: the text's number, the line's, and what joins need."""
    data = b"\n".join(texts)
    breaks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10)
    bounds = np.concatenate([[-1], breaks, [len(data)]])
    hashes, starts = tokens_in_order(data)
    line_of = np.searchsorted(breaks, starts)
    text_first = np.searchsorted(breaks, np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]))
    step = 1 << LINE_BITS
    for low in range(0, len(breaks) + 1, step):
        a, b = np.searchsorted(line_of, (low, low + step))
        if a == b:
            continue
        own = hashes[a:b]
        keys = ((line_of[a:b] - low).astype(np.uint64) << np.uint64(RANK_BITS + HASH_BITS)
                | ranks[_counter(own)].astype(np.uint64) << np.uint64(HASH_BITS)
                | own & np.uint64((1 << HASH_BITS) - 1))
        keys = distinct(keys)
        lines = (keys >> np.uint64(RANK_BITS + HASH_BITS)).astype(np.int64)
        firsts = np.flatnonzero(np.diff(lines, prepend=-1))
        sizes = np.diff(firsts, append=len(keys))
        enough = sizes >= min_tokens
        few = np.flatnonzero(~enough)
        begin, end = (bounds[lines[firsts[few]] + low + i] for i in (0, 1))
        few, begin, end = (x[end - begin > min_chars] for x in (few, begin, end))
        enough[few] = [len(b"".join(data[b + 1:e].split()).decode("utf-8", "surrogatepass")) >= min_chars
                       for b, e in zip(begin, end, strict=True)]
        keys = keys[np.repeat(enough, sizes)]
        lines, sizes = lines[firsts][enough] + low, sizes[enough]
        if not len(lines):
            continue
        firsts = np.cumsum(sizes) - sizes
        tokens = keys & np.uint64((1 << (RANK_BITS + HASH_BITS)) - 1)
        spread = mix(tokens)
        bit = np.uint64(1) << (spread & np.uint64(63))
        within = np.arange(len(keys)) - np.repeat(firsts, sizes)
        # A token that occurs once anywhere can't be shared; such tokens come first.
        skipped = np.add.reduceat((tokens >> np.uint64(HASH_BITS) == 0).astype(np.int64), firsts)
        compared = neighbours_compared(sizes, percent)
        prefix_sizes = np.where(compared > skipped, compared - skipped + 1, 0)
        in_prefix = (within >= np.repeat(skipped, sizes)) & (within < np.repeat(skipped + prefix_sizes, sizes))
        text_of = np.searchsorted(text_first, lines, side="right") - 1
        yield {
            "text": text_of, "line": lines - text_first[text_of], "size": sizes,
            "digest0": np.add.reduceat(spread, firsts).view(np.int64),
            "digest1": np.bitwise_xor.reduceat(spread * np.uint64(3), firsts).view(np.int64),
            "parity": np.bitwise_xor.reduceat(bit, firsts).view(np.int64),
            "tokens": tokens.astype(np.uint32).view(np.int32), "skipped": skipped, "in_prefix": in_prefix,
            "prefix_sizes": prefix_sizes,
        }


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)


def _texts(documents: DataFrame, key: str, text: str) -> DataFrame:
    return documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))


def sketched_lines(documents: DataFrame, key: str, text: str, ranks: Broadcast, min_tokens: int,
                   min_chars: int, percent: int) -> DataFrame:
    """What the search for candidates needs of every line, without its full token set."""
    names = [c.split()[0] for c in LINE_COLUMNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, _, texts in groups(batch.column(1).to_pylist()):
                for x in line_sets(texts, ranks.value, min_tokens, min_chars, percent):
                    prefix = pa.Array.from_buffers(pa.binary(), len(x["line"]), [
                        None, pa.py_buffer(_offsets(4 * x["prefix_sizes"])), pa.py_buffer(x["tokens"][x["in_prefix"]])])
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array(x["text"] + first)), pa.array(x["line"].astype(np.int32)),
                        pa.array(x["size"].astype(np.int32)),
                        *(pa.array(x[c]) for c in ("digest0", "digest1", "parity")),
                        pa.array(x["skipped"].astype(np.int32)), prefix], names)

    return _texts(documents, key, text).mapInArrow(run, LINE_COLUMNS)


def token_sets(documents: DataFrame, key: str, text: str, ranks: Broadcast, min_tokens: int, min_chars: int,
               percent: int, wanted: DataFrame) -> DataFrame:
    """``(id, line, tokens)`` of the lines with a digest in ``wanted``, and of few others."""
    mark = F.col("digest0").bitwiseAND(F.lit(MARKS - 1))
    parts = wanted.groupBy(F.floor(mark / PART).cast("int").alias("part")).agg(
        F.bitmap_construct_agg((mark % PART).cast("long")).alias("bits")).collect()
    table = np.zeros((MARKS // PART, PART // 8), dtype=np.uint8)  # of fixed size, whatever the number of lines
    for part, bits in parts:
        table[part] = np.frombuffer(bits, dtype=np.uint8)
    marks = documents.sparkSession.sparkContext.broadcast(table.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, _, texts in groups(batch.column(1).to_pylist()):
                for x in line_sets(texts, ranks.value, min_tokens, min_chars, percent):
                    at = x["digest0"] & (MARKS - 1)
                    marked = (marks.value[at >> 3] >> (at & 7) & 1).astype(bool)
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array(x["text"][marked] + first)), pa.array(x["line"][marked].astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(_offsets(x["size"][marked])),
                                                 pa.array(x["tokens"][np.repeat(marked, x["size"])]))], ["id", "line", "tokens"])

    return _texts(documents, key, text).mapInArrow(run, "id long, line int, tokens array<int>")


def neighbour_index(classes: DataFrame) -> DataFrame:
    """``(key, id, line, place, common)`` for the neighbouring tokens in each prefix that more than one class has."""
    names = ["key", "id", "line", "place"]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch.column(3).to_pylist()
            sizes = np.array([len(p) // 4 for p in prefixes], dtype=np.int64)
            tokens = np.frombuffer(b"".join(prefixes), dtype=np.uint32).astype(np.uint64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            at = np.flatnonzero(row[1:] == row[:-1])
            place = at - (np.cumsum(sizes) - sizes)[row[at]] + batch.column(2).to_numpy()[row[at]]
            rows = pa.array(row[at])
            yield pa.RecordBatch.from_arrays([
                pa.array(mix(tokens[at] * BASE + tokens[at + 1]).view(np.int64)), batch.column(0).take(rows),
                batch.column(1).take(rows), pa.array(place.astype(np.int32))], names)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, many = None, None  # the rows of a key that may go on in the next batch, or that key if it is common
        for batch in itertools.chain(batches, [None]):
            if batch is None or not batch.num_rows:
                rows = held
            else:
                rows = batch if held is None else pa.concat_batches([held, batch])
            if rows is None:
                continue
            found = rows.column(0).to_numpy()
            starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            sizes = np.diff(starts, append=len(found))
            common = (sizes > COMMON) | (found[starts] == many if many is not None else False)
            held = None
            if batch is not None and not common[-1]:
                held, sizes, common = rows.slice(starts[-1]), sizes[:-1], common[:-1]
            many = found[-1] if held is None else None
            shared = np.repeat((sizes > 1) | common, sizes)
            yield pa.RecordBatch.from_arrays(
                [*rows.slice(0, len(shared)).filter(pa.array(shared)).columns, pa.array(np.repeat(common, sizes)[shared])],
                [*names, "common"])

    schema = "key long, id long, line int, place int"
    rows = classes.select("id", "line", "skipped", "prefix").mapInArrow(keys, schema)
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(repeated, f"{schema}, common boolean")


def _differ(a: str, b: str) -> Column:
    """In how many bits the parity maps differ: at most as many as tokens differ."""
    return F.bit_count(F.col(f"{a}.parity").bitwiseXOR(F.col(f"{b}.parity")))


def _may_match(a: str, b: str, percent: int) -> Column:
    """Length, positional and parity filters on two index rows."""
    size_a, size_b, place_a, place_b = (F.col(f"{side}.{c}") for c in ("size", "place") for side in (a, b))
    union_share = 100 + percent
    needed = (size_a + size_b) * percent  # union_share * the smallest overlap that reaches the threshold
    most = F.least(place_a, place_b) + F.least(size_a - place_a, size_b - place_b)
    return ((F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent)
            & (most * union_share >= needed)
            & ((size_a + size_b - _differ(a, b)) * union_share >= 2 * needed))


def _follows(a: str, b: str) -> Column:
    """Whether line ``a`` comes after line ``b``; compared column by column, which is faster than structs."""
    return (F.col(f"{a}.id") > F.col(f"{b}.id")) | (
        (F.col(f"{a}.id") == F.col(f"{b}.id")) & (F.col(f"{a}.line") > F.col(f"{b}.line")))


def _candidates(later: DataFrame, earlier: DataFrame, percent: int) -> DataFrame:
    """``(id, line, early)`` for index rows that share a key and may be similar; ``early`` starts with the likeliest."""
    return later.alias("l").join(earlier.alias("e"), [
        F.col("l.key") == F.col("e.key"), _follows("l", "e"), _may_match("l", "e", percent)]).select(
        "l.id", "l.line", F.struct(_differ("l", "e").alias("differ"), "e.id", "e.line").alias("early"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The classes ``(id, line)`` that resemble the earlier class they are paired with."""
    early = sets.select(F.col("id").alias("early_id"), F.col("line").alias("early_line"), F.col("tokens").alias("early_tokens"))
    common = F.size(F.array_intersect("tokens", "early_tokens"))
    pairs = pairs.select("id", "line", F.col("early.id").alias("early_id"), F.col("early.line").alias("early_line"))
    return pairs.join(sets, ["id", "line"]).join(early, ["early_id", "early_line"]).where(
        common * 100 >= (F.size("tokens") + F.size("early_tokens") - common) * percent).select("id", "line").distinct()


def repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80,
                   min_tokens: int = 5, min_chars: int = 40) -> DataFrame:
    """``(id, line)`` of every line that resembles an earlier one; lines count from 0, and ids must be unique."""
    if percent < 80:
        raise ValueError("lines are compared from a similarity of 80 percent on")
    spark = documents.sparkSession
    folder = run_dir(spark, "line-dedup")
    ranks = spark.sparkContext.broadcast(rarity_ranks(documents, text))
    how = (key, text, ranks, min_tokens, min_chars, percent)
    lines = write_and_release(sketched_lines(documents, *how), f"{folder}/lines")
    digest = ["size", "digest0", "digest1"]
    classes = lines.groupBy(*digest).agg(F.min(F.struct("id", "line", "parity", "skipped", "prefix")).alias("m"))
    classes = write_and_release(classes.select(*digest, "m.*"), f"{folder}/classes")

    shared = write_and_release(neighbour_index(classes), f"{folder}/shared")
    index = write_and_release(shared.join(classes.select("id", "line", "size", "parity"), ["id", "line"]), f"{folder}/index")
    rare, common = index.where("NOT common"), index.where("common")
    earliest = common.groupBy("key").agg(F.min(F.struct("id", "line", "size", "parity", "place")).alias("e"))
    pairs = _candidates(rare, rare, percent).unionByName(_candidates(common, earliest.select("key", "e.*"), percent))
    pairs = write_and_release(pairs.groupBy("id", "line").agg(F.collect_set("early").alias("early")), f"{folder}/pairs")

    sides = pairs.select("id", "line").unionByName(pairs.select(F.explode("early").alias("e")).select("e.id", "e.line"))
    wanted = classes.join(sides.unionByName(common.select("id", "line")), ["id", "line"], "left_semi").select("digest0")
    sets = token_sets(documents, *how, wanted).join(classes.select("id", "line"), ["id", "line"], "left_semi")
    sets = write_and_release(sets, f"{folder}/sets")
    likeliest = pairs.select("id", "line", F.array_min("early").alias("early"))
    settled = write_and_release(_verified(likeliest, sets, percent), f"{folder}/settled")
    others = pairs.where(F.size("early") > 1).join(settled, ["id", "line"], "left_anti").select(
        "id", "line", F.explode(F.array_except("early", F.array(F.array_min("early")))).alias("early"))
    unsettled = common.join(settled, ["id", "line"], "left_anti")
    others = others.unionByName(_candidates(unsettled, common, percent)).distinct()
    later = settled.unionByName(_verified(others, sets, percent))

    order = F.struct("id", "line")
    flagged = classes.select(*digest, order.alias("first")).join(
        later.select(order.alias("first"), F.lit(True).alias("gone")), "first", "left")
    gone = lines.select("id", "line", *digest).join(flagged, digest).where(
        F.coalesce("gone", F.lit(False)) | (order != F.col("first"))).select("id", "line")
    return write_and_release(gone, f"{folder}/gone")


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80,
                        min_tokens: int = 5, min_chars: int = 40, removed: str | None = None) -> DataFrame:
    """``documents`` without the lines that repeat earlier ones.

    ``removed`` names a column to add with the number of lines taken from each document.
    """
    row_id = free_name(documents, "row_id")
    rows, _ = with_row_ids(documents, key, row_id, unique=True)
    gone = repeated_lines(rows, row_id, text, percent, min_tokens, min_chars).distinct().groupBy("id").agg(
        F.collect_list("line").alias("gone"))
    joined = rows.select(F.struct("*").alias("d")).join(gone.hint("shuffle_hash"), F.col(f"d.{row_id}") == F.col("id"), "left")
    parts = F.split(F.col(f"d.{text}"), "\n", -1)
    stay = F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "gone"), lambda i: F.get(parts, i))
    cleaned = F.when(F.col("gone").isNull(), F.col(f"d.{text}")).otherwise(F.array_join(stay, "\n"))
    columns = [cleaned.alias(c) if c == text else F.col(f"d.{c}") for c in documents.columns]
    if removed:
        columns.append(F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias(removed))
    return joined.select(*columns)
