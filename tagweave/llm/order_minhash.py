"""Document fingerprints by Order MinHash, in SQL functions only.

A text is taken as the k-mers of its words.  A run of more than 40 characters without a
space counts as its characters, so an edit changes only the k-mers near it.
Equal k-mers are told apart by their occurrence number.  Hashes of (k-mer, occurrence)
fall into 64 ranges; from each range the two smallest are selected, put back into text order
and hashed as a tuple.  A range with only one k-mer borrows the smallest of the next used
range (the last one that of the first), so every hash covers an ordered pair.  Two texts agree in such a hash only if they share both k-mers in the
same order, so the share of equal hashes follows edit distance and not only
the shared vocabulary (Marcais et al., Locality-sensitive hashing for the edit distance;
the ranges take the place of one permutation for each hash).

Null texts count as empty.  An empty text has a fingerprint of its own, and texts of fewer
words than a k-mer have that of their only one.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
RANGE_BITS = 6
LONGEST_WORD = 40  # longer runs without a space are taken by characters
MOST_STRETCHES = 1_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeats(ordered: Column, rank: Column, at: Column) -> Column:
    """How many equal ranks stand before place ``at`` of the sorted array, by halving steps."""

    def count(highest: int) -> Column:
        steps = F.array(*(F.lit(1 << bit) for bit in range(highest, -1, -1)))
        return F.aggregate(steps, F.lit(0), lambda known, step: F.when(
            F.get(ordered, at - known - step)["rank"] == rank, known + step).otherwise(known))

    return F.when(F.get(ordered, at - 4)["rank"] == rank, count(27)).otherwise(count(1))


def _words(text: Column) -> Column:
    def is_long(word: Column) -> Column:
        return F.length(word) > LONGEST_WORD

    def cut(words: Column) -> Column:
        return F.flatten(F.transform(words, lambda w: F.when(is_long(w), F.split(w, "")).otherwise(F.array(w))))

    return let(F.split(text, " "), lambda words: F.when(F.exists(words, is_long), cut(words)).otherwise(words))


def _range(value: Column) -> Column:
    return F.shiftright(value, 64 - RANGE_BITS)


def fingerprint(text: Column) -> Column:
    """Array of up to 64 tuple hashes."""
    text = F.coalesce(text, F.lit(""))

    def kmers(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0)))
        return F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(WORDS))))

    def placed(hashes: Column) -> Column:
        return F.transform(hashes, lambda kmer, i: F.struct(kmer.alias("rank"), i.alias("place")))

    def numbered(ordered: Column) -> Column:
        return F.transform(ordered, lambda e, i: F.struct(F.when(
            F.get(ordered, i - 1)["rank"] == e["rank"], F.xxhash64(e["rank"], _repeats(ordered, e["rank"], i))).otherwise(
            e["rank"]).alias("rank"), e["place"].alias("place")))

    def ranked(hashes: Column) -> Column:
        """The k-mers by rank: the hash of the k-mer, with its number from the second occurrence on."""
        ordered = F.sort_array(placed(hashes))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), ordered).otherwise(
            let(ordered, lambda o: F.sort_array(numbered(o))))

    def smallest(ranked: Column) -> Column:
        return F.filter(ranked, lambda e, i: (i < 2) | (_range(F.get(ranked, i - 2)["rank"]) != _range(e["rank"])))

    def tuples(chosen: Column) -> Column:
        def code(first: Column, i: Column) -> Column:
            before, after = F.get(chosen, i - 1), F.get(chosen, (i + 1) % F.size(chosen))
            return F.when((i > 0) & (_range(before["rank"]) == _range(first["rank"])), None).when(
                first["place"] < after["place"], F.hash(first["rank"], after["rank"])).otherwise(
                F.hash(after["rank"], first["rank"]))

        return F.array_compact(F.transform(chosen, code))

    return let(let(let(let(_words(text), kmers), ranked), smallest), tuples)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal tuple hashes, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))


def as_text(codes: Column) -> Column:
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.lower(F.hex(c.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next smaller key; the last takes the first's.

    Rows are dealt into stretches of the key range.  The first row of each stretch also
    goes to the end of the one before it, so no task sees more than its stretch.  Null
    keys come last; rows of equal keys follow each other in the order of ``columns``.
    """
    stretches = min(MOST_STRETCHES, 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = sorted(set(rows.approxQuantile(key, [i / stretches for i in range(1, stretches)], 0.2 / stretches)))
    edges = F.array(*(F.lit(c) for c in cuts)) if cuts else F.array().cast("array<double>")
    stretch = F.size(F.filter(edges, lambda c: c >= F.coalesce(F.col(key), F.lit(float("-inf")))))
    heads = rows.select(stretch.alias("stretch"), key).groupBy("stretch").agg(F.max(key).alias("head"))
    order = Window.orderBy("stretch")  # over one row for each stretch
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("head", F.coalesce(F.lag("stretch").over(order), F.max("stretch").over(everywhere)).alias("also"))
    dealt = rows.withColumn("stretch", stretch).join(F.broadcast(heads), F.col(key) == F.col("head"), "left")
    dealt = dealt.withColumn("in", F.explode(F.when(F.col("also").isNull(), F.array("stretch")).otherwise(
        F.array("stretch", F.col("also") + F.lit(0.5)))))
    within = Window.partitionBy(F.floor("in").alias("p")).orderBy(
        F.col("in"), F.col(key).desc_nulls_last(), *columns)
    following = [F.lead(c).over(within).alias(f"next_{c}") for c in columns]
    return dealt.select("in", *rows.columns, *following).where("in = floor(in)").drop("in")
