"""Near-duplicate documents by b-bit MinHash.

Each text becomes the set of its distinct word shingles.  128 minima of the set give

- band keys (32 bands of 4 minima), which propose candidates: two texts of similarity 0.8
  miss each other in all bands once in about 20 million cases;
- a signature of two bits of every minimum, packed into bit planes.  The share of
  equal minima follows from bit counts and is corrected for the quarter of unequal
  minima whose two bits agree by chance.

Candidates whose estimate is more than four standard errors under the threshold are
dropped, as are those that a 1024-bit parity map of the two sets proves too different; all
others are confirmed on the full shingle sets.  Equal sets are one class from
the start.  Within a bucket, members are first compared with one member drawn at
random for each band, which joins dense groups of copies in linear time; then only members
whose components still differ are compared with each other, so no link is lost and
no bucket is expanded into all its pairs.

Texts that are null or hold no words are linked with nothing.  Repeated ids count as one
document for links.  Documents without an id are compared like all others, each as a
document of its own that comes after those with an id.  Columns other than the two named
are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.llm.rows import with_row_ids
from tagweave.llm.wordhash import BASE, groups, mix, shingles, words_by_text
from tagweave.operators.components import connected_components
from tagweave.sources.storage import run_dir, write_parquet

MINIMA, BAND = 128, 4
SEEDS = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64) * BASE)
PLANES = ["low0", "low1", "high0", "high1"]
SIGNATURE = ", ".join(f"{p} long" for p in PLANES)
MAP_WORDS = 16
MAP = [f"map{i}" for i in range(MAP_WORDS)]
MARKS, PART = 1 << 26, 1 << 15  # bits that mark wanted ids, in parts as large as Spark's bitmaps
DRAWS = 4  # members drawn by other bands that a text is compared with at first


def minima(sets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """``MINIMA`` minima (rows) of each of the consecutive sets (columns)."""
    return np.stack([np.minimum.reduceat((sets ^ SEEDS[i]) * (SEEDS[MINIMA + i] | np.uint64(1)), firsts)
                     for i in range(MINIMA)])


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Two bits of each of the minima as four 64-bit columns.

    The low bits of two unequal minima agree under every seed or under none, so they are spread first.
    """
    values = mix(values)
    planes = [np.packbits(((values >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8), axis=0) for bit in (0, 1)]
    return np.concatenate([np.ascontiguousarray(p.T).view(np.int64) for p in planes], axis=1)


def parity_maps(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set, the parity of how many members fall to each of 1024 places, as 64-bit columns."""
    bits = MAP_WORDS * 64
    place = np.repeat(np.arange(len(sizes)) * bits, sizes) + (sets % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(place, minlength=len(sizes) * bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(len(sizes), MAP_WORDS)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band (columns) of each set (rows)."""
    parts = values.reshape(MINIMA // BAND, BAND, -1)
    keys = np.arange(MINIMA // BAND, dtype=np.uint64)[:, None] * np.ones(values.shape[1], dtype=np.uint64)
    for i in range(BAND):
        keys = mix(keys * BASE + parts[:, i])
    return keys.T.view(np.int64)


def _mark(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(MARKS))


def marked_ids(ids: DataFrame, key: str) -> Broadcast:
    """A table of ``MARKS`` bits with one set for each id: a filter of fixed size that misses none of them."""
    mark = _mark(key)
    parts = ids.groupBy(F.floor(mark / PART).cast("int").alias("part")).agg(
        F.bitmap_construct_agg((mark % PART).cast("long")).alias("bits")).toArrow()
    table = np.zeros((MARKS // PART, PART // 8), dtype=np.uint8)
    for part, bits in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist(), strict=True):
        table[part] = np.frombuffer(bits, dtype=np.uint8)
    return ids.sparkSession.sparkContext.broadcast(table.ravel())


def shingle_sets(documents: DataFrame, key: str, text: str, width: int, marks: Broadcast) -> DataFrame:
    """``(id, shingles)`` with the hashes of the distinct shingles, ascending, of the marked texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((marks.value[places >> 3] >> (places & 7) & 1).astype(bool)))
            for first, end, texts in groups(batch.column(1).to_pylist()):
                hashes, ends = words_by_text(texts)
                sets = [shingles(hashes[a:b], width).view(np.int64) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), _mark(key).alias("mark"))
    return rows.mapInArrow(run, "id long, shingles array<long>")


def signatures(documents: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Set size, set digest, packed signature and band keys of every document."""
    names = ["id", "n_shingles", "digest0", "digest1", *PLANES, *MAP, "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in groups(batch.column(1).to_pylist()):
                hashes, ends = words_by_text(texts)
                sets = [shingles(hashes[a:b], width) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                columns = np.zeros((len(sets), 2 + len(PLANES) + MAP_WORDS), dtype=np.int64)
                bands = np.zeros((len(sets), MINIMA // BAND), dtype=np.int64)
                if len(full):
                    joined = np.concatenate(sets)
                    firsts = (np.cumsum(sizes) - sizes)[full]
                    lowest = minima(joined, firsts)
                    columns[full, 0] = np.add.reduceat(mix(joined), firsts).view(np.int64)
                    columns[full, 1] = np.bitwise_xor.reduceat(joined, firsts).view(np.int64)
                    columns[full, 2:6] = bit_planes(lowest)
                    columns[:, 6:] = parity_maps(joined, sizes)
                    bands[full] = band_keys(lowest)
                keys = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands.shape[1]), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(sizes),
                     *(pa.array(np.ascontiguousarray(c)) for c in columns.T), keys], names)

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(
        run, f"id long, n_shingles long, digest0 long, digest1 long, {SIGNATURE}, {', '.join(m + ' long' for m in MAP)}, bands array<long>")


def estimate(a: str, b: str) -> Column:
    """Collision-corrected similarity of two structs of bit planes."""
    differ = sum((F.bit_count(F.col(f"{a}.low{i}").bitwiseXOR(F.col(f"{b}.low{i}")).bitwiseOR(
        F.col(f"{a}.high{i}").bitwiseXOR(F.col(f"{b}.high{i}")))) for i in (0, 1)), F.lit(0))
    return (F.lit(0.75) - differ / F.lit(float(MINIMA))) / F.lit(0.75)


def possible(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parity maps allow the similarity; never false for a pair that reaches it."""
    total = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    differ = sum((F.bit_count(F.col(f"{a}.{m}").bitwiseXOR(F.col(f"{b}.{m}"))) for m in MAP), F.lit(0))
    return (total - differ) * 100 >= (total + differ) * percent


def plausible(pairs: DataFrame, classes: DataFrame, cut: float, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs that the parity maps and the signatures allow, with ``likeness``."""
    sides = {x: classes.select(F.col("id").alias(x), F.struct("n_shingles", *PLANES, *MAP).alias(f"s{x}")) for x in "ab"}
    return pairs.join(sides["a"], "a").join(sides["b"], "b").where(possible("sa", "sb", percent)).select(
        "a", "b", estimate("sa", "sb").alias("likeness")).where(F.col("likeness") >= cut)


def confirm(pairs: DataFrame, documents: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs whose full shingle sets are similar enough.

    Texts outside the pairs are passed over where they are read; the few that share a mark
    with a wanted one are shuffled in vain, and the joins drop them.
    """
    wanted = marked_ids(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id")
    sets = shingle_sets(documents, key, text, width, wanted)
    sets = sets.groupBy("id").agg(F.min("shingles").alias("shingles"))  # both joins read this one shuffle
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(left, "a").join(right, "b").where(
        common * 100 >= (F.size("sa") + F.size("sb") - common) * percent).select("a", "b")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id``, ``kept``.

    Documents whose shingle sets share at least ``percent`` of their union are linked;
    ``component_id`` is the smallest id that links reach, and only that document is kept.
    It is null where links reach no document with an id; the first of those is kept.
    """
    spark = documents.sparkSession
    documents, highest = with_row_ids(documents.select(key, text), key, "row_id")
    name, key = key, "row_id"
    folder = run_dir(spark, "near-duplicates")
    cut = percent / 100 - 4 * (0.25 * 0.75 * 1.35 / MINIMA) ** 0.5
    signed = write_parquet(signatures(documents, key, text, width), f"{folder}/signatures")
    digest = ["n_shingles", "digest0", "digest1"]
    classes = signed.where("n_shingles > 0").groupBy(*digest).agg(
        F.min(F.struct("id", *PLANES, *MAP, "bands")).alias("m"))
    classes = write_parquet(classes.select(*digest, "m.*"), f"{folder}/classes")

    # Ids combined with the random bucket key order the members of each bucket differently.
    members = classes.select("id", F.explode("bands").alias("bucket"))
    drawn = members.groupBy("bucket").agg(
        F.min(F.col("id").bitwiseXOR(F.col("bucket"))).alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    drawn = drawn.select("bucket", F.col("b").bitwiseXOR(F.col("bucket")).alias("b"))
    members = write_parquet(members.join(drawn, "bucket"), f"{folder}/members")
    first = members.where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    first = plausible(first, classes, cut, percent).groupBy("a").agg(
        F.collect_list(F.struct(-F.col("likeness"), "b")).alias("c"))
    first = first.select("a", F.explode(F.slice(F.sort_array("c"), 1, DRAWS)).alias("c"))
    first = write_parquet(first.select("a", "c.b"), f"{folder}/drawn")
    links = write_parquet(confirm(first, documents, key, text, width, percent), f"{folder}/links")
    parts = write_parquet(connected_components(links), f"{folder}/parts")

    # Buckets that still hold more than one component.
    placed = members.drop("b").join(parts.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    placed = placed.join(mixed.select("bucket"), "bucket").join(
        classes.select("id", F.struct("n_shingles", *PLANES, *MAP).alias("s")), "id")
    placed = write_parquet(placed, f"{folder}/mixed")
    rest = placed.alias("l").join(placed.alias("r"), [
        F.col("l.bucket") == F.col("r.bucket"), F.col("l.component") < F.col("r.component"),
        possible("l.s", "r.s", percent), estimate("l.s", "r.s") >= cut])
    rest = write_parquet(rest.select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct(), f"{folder}/rest")
    more = confirm(rest, documents, key, text, width, percent)
    parts = connected_components(links.unionByName(more))

    lowest = classes.select(*digest, "id").join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        *digest, F.coalesce("component", "id").alias("component_id"))
    found = signed.select("id", *digest).join(lowest, digest, "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.when(F.col("id") <= highest, F.col("id")).alias(name), "n_shingles",
                        F.when(component <= highest, component).alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
