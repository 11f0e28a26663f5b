"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or a system turn (optional) and then user and assistant turns in
alternation, ending with the assistant.  For the choice of edits a turn matters only by its role and
fault, so a conversation is a word over a small alphabet.  Frequent neighbours are replaced by new
symbols, as in Re-Pair, over the words of all conversations.  Every symbol gets one transfer
matrix: for each pair of states of the role grammar, the least cost of repairing the turns it
stands for and the edits that do it, as a rope of the parts' edits.  The matrix of a new symbol is
the min-plus product of the matrices of its two parts, so repeated stretches are solved once for
the whole corpus, and a conversation costs one step for each symbol left in its word.

Edits are written K (keep), R (change the role), D (delete) and I (insert an empty turn).  Insertions
belong to the turn after them, so the edits of a stretch of n turns hold exactly n letters other than
I and end with one.  Of two different such strings neither begins with the other; the least
string of a whole is thus made of the least strings of its parts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.sources.storage import run_dir, write_parquet

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# States of the role grammar: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ACCEPTED = (START, ASSISTANT)
# The turn that the grammar lets follow each state, by role initial; only the start also allows a system turn.
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
STATE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}

# Symbols of turns: role initials of sound turns, the same in upper case for cut-off ones, other
# roles as x and X, and - for turns that must go.
TURNS = "suaxSUAX-"
FIRST_RULE = 0x100  # code point of the first symbol that stands for two others
ROUNDS = 8

VISIBLE = r"[^\x20\x09-\x0D]"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


class Rope:
    """Edits as a tree of shared parts, written out only where two of equal cost must be compared."""

    __slots__ = ("left", "right", "text")

    def __init__(self, left: Rope | None = None, right: Rope | None = None, text: str | None = None):
        self.left, self.right, self.text = left, right, text

    def __str__(self) -> str:
        if self.text is not None:
            return self.text
        parts, todo = [], [self]
        while todo:
            rope = todo.pop()
            if rope.text is not None:
                parts.append(rope.text)
            else:
                todo += (rope.right, rope.left)
        return "".join(parts)


Best = tuple[int, Rope]
Matrix = dict[tuple[int, int], Best]


def better(a: Best | None, b: Best) -> Best:
    """The cheaper of two repairs; of equally cheap ones the one whose edits come first in ASCII."""
    if a is None or b[0] < a[0]:
        return b
    if b[0] > a[0] or b[1] is a[1]:
        return a
    return b if str(b[1]) < str(a[1]) else a


def turn_matrix(symbol: str) -> Matrix:
    """Cost and edits of one turn, with the turns inserted before it, from each state to each state."""
    best: Matrix = {}
    extra = CUT_OFF if symbol.isupper() else 0
    role = symbol.lower()
    for start in range(4):
        state = start
        for inserted in range(4):  # more than three insertions would come back to an earlier state
            cost, edits = INSERT * inserted, "I" * inserted
            moves = [(state, DELETE, "D")]
            if symbol != "-":
                moves.append((STATE[NEXT[state]], REROLE + extra, "R"))
                if role == NEXT[state] or (role == "s" and state == START):
                    moves.append((STATE[role], extra, "K"))
            for end, price, letter in moves:
                best[start, end] = better(best.get((start, end)), (cost + price, Rope(text=edits + letter)))
            state = STATE[NEXT[state]]
    return best


def product(a: Matrix, b: Matrix) -> Matrix:
    """The min-plus product: two stretches of turns repaired one after the other."""
    best: Matrix = {}
    for (start, middle), (cost, edits) in a.items():
        for end in range(4):
            if (middle, end) in b:
                more, rest = b[middle, end]
                best[start, end] = better(best.get((start, end)), (cost + more, Rope(edits, rest)))
    return best


def shorten(word: str, rules: Sequence[str]) -> str:
    """Write ``word`` with the symbols of ``rules``, the pairs that new symbols stand for, parts before wholes."""
    for number, pair in enumerate(rules):
        word = word.replace(pair, chr(FIRST_RULE + number))
    return word


class Repairer:
    """Transfer matrices of all symbols of a grammar, and the repairs found with them."""

    def __init__(self, rules: list[str]):
        self.rules = rules
        self.matrices = {symbol: turn_matrix(symbol) for symbol in TURNS}
        for number, (first, second) in enumerate(rules):
            self.matrices[chr(FIRST_RULE + number)] = product(self.matrices[first], self.matrices[second])

    def repair(self, word: str) -> tuple[int, str]:
        """Least cost and first cheapest edits of a conversation given as turn symbols."""
        states: dict[int, Best] = {START: (0, Rope(text=""))}
        for symbol in shorten(word, self.rules):
            reached: dict[int, Best] = {}
            for (start, end), (cost, edits) in self.matrices[symbol].items():
                if start in states:
                    before, done = states[start]
                    reached[end] = better(reached.get(end), (before + cost, Rope(done, edits)))
            states = reached
        found = []
        for state, (cost, edits) in states.items():
            text = str(edits)
            while state not in ACCEPTED:
                cost, text, state = cost + INSERT, text + "I", STATE[NEXT[state]]
            found.append((cost, text))
        return min(found)


def learn_rules(words: DataFrame, rounds: int = ROUNDS) -> list[str]:
    """Pairs of neighbouring symbols worth a symbol of their own, over all ``words (symbols)``.

    In each round the pairs of all words are counted on the executors and the most frequent ones
    become rules, as long as they share no symbol with a more frequent pair of the round.  The
    number of distinct pairs is at most the square of the number of symbols, and a round adds at most
    half as many rules as there are symbols.  Rules only save work; repairs do not depend on them.
    """
    rules: list[str] = []
    for _ in range(rounds):

        def count(batches: Iterator[pd.DataFrame], known: tuple[str, ...] = tuple(rules)) -> Iterator[pd.DataFrame]:
            pairs: Counter[str] = Counter()
            for batch in batches:
                for word, times in batch["symbols"].value_counts().items():
                    short = shorten(word, known)
                    for pair in map("".join, zip(short, short[1:])):
                        pairs[pair] += times
            yield pd.DataFrame({"pair": list(pairs), "n": list(pairs.values())}).astype({"pair": str, "n": "int64"})

        counted = words.mapInPandas(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        used: set[str] = set()
        for row in counted.where("n > 1").orderBy(F.desc("n"), "pair").collect():
            if not used & set(row.pair):
                used |= set(row.pair)
                rules.append(row.pair)
        if not used:
            break
    return rules


def _marked(turns: DataFrame) -> DataFrame:
    """The turns with nulls as one space, and a digest of role and text that also orders equal turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"),
                                                     role.alias("role"), text.alias("text"))
    key = F.md5(F.encode(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), "UTF-8"))
    return rows.withColumn("digest", F.unhex(key))


def _symbol(role: Column) -> Column:
    return F.when(role.isin("s", "u", "a"), role).otherwise("x")


def conversation_faults(marked: DataFrame) -> DataFrame:
    """One row per conversation: its faults counted, and its turns as symbols in order.

    Each turn counts under its first fault: blank, duplicate (role and text of an earlier turn) or
    truncated (its last character that is no white space is not ``.``, ``!`` or ``?``).
    Texts stay where they are read; only digests and flags are shuffled.
    """
    last = F.regexp_extract("text", rf"({VISIBLE})[\x20\x09-\x0D]*\z", 1)
    flags = marked.select("conv_id", "turn", "digest", F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1)).alias("initial"),
                          (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("open"))
    copies = flags.groupBy("conv_id", "digest", "turn", "initial", "blank", "open").agg(F.count(F.lit(1)).alias("times"))
    first = copies.groupBy("conv_id", "digest").agg(
        F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("first"))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"))
    told = copies.join(first, ["conv_id", "digest"]).withColumn("fresh", place.eqNullSafe(F.col("first")))
    sound = _symbol(F.col("initial"))
    symbol = F.when(F.col("blank"), "b").when(~F.col("fresh"), "d").when(F.col("open"), F.upper(sound)).otherwise(sound)
    entry = F.struct(place.alias("place"), F.col("digest"), F.col("initial"), symbol.alias("symbol"), F.col("times"))
    listed = told.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(entry)).alias("t"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.count_distinct("turn").alias("numbers"))
    repeated = F.transform("t", lambda e: F.concat(
        e["symbol"], F.repeat(F.when(e["symbol"] == "b", "b").otherwise("d"), (e["times"] - 1).cast("int"))))
    initials = F.concat_ws("", F.transform("t", lambda e: F.repeat(e["initial"], e["times"].cast("int"))))
    listed = listed.select("conv_id", F.concat_ws("", repeated).alias("word"), initials.alias("initials"),
                           F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers"), F.lit(0)).alias("gaps"))
    legal = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return listed.select(
        "conv_id", F.translate("word", "bd", "--").alias("symbols"), "gaps",
        F.regexp_count("word", F.lit("b")).alias("blank"), F.regexp_count("word", F.lit("d")).alias("duplicate"),
        F.regexp_count("word", F.lit("[SUAX]")).alias("truncated"),
        (F.length("initials") - 1 - legal).alias("illegal"))


def find_repairs(faults: DataFrame, rules: list[str]) -> DataFrame:
    """``faults`` with the least ``cost`` of a repair and its edits, ``audit``."""
    columns = ["conv_id", *COUNTS, "cost", "audit"]

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repairer = Repairer(rules)
        for batch in batches:
            done = {word: repairer.repair(word) for word in batch["symbols"].unique()}
            batch["cost"] = [done[word][0] for word in batch["symbols"]]
            batch["audit"] = [done[word][1] for word in batch["symbols"]]
            yield batch[columns]

    return faults.mapInPandas(repair, f"conv_id long, {REPORT}")


def edited_turns(audit: str, roles: Iterator[str]) -> Iterator[tuple[str, bool]]:
    """Follow ``audit``: for every turn of the result its role and whether it has the next turn's text.

    ``roles`` are those of the given turns; deleted ones are passed over as ``("", True)``.
    """
    state = START
    for edit in audit:
        if edit == "D":
            next(roles)
            yield "", True
            continue
        role = ROLES[NEXT[state]]
        if edit == "K":
            role = next(roles)
        elif edit == "R":
            next(roles)
        state = STATE[role[0]]
        yield role, edit != "I"


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text``, places counted from 0."""
    return _rewrite(turns, repairs, "conv_id long, place long, role string, text string", _Lines)


def with_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``repairs`` with ``repaired_sha256``, the digest of the repaired ``role:text`` lines."""
    return _rewrite(turns, repairs, f"conv_id long, {REPORT}, repaired_sha256 string", _Digests)


class _Lines:
    """Writes the repaired turns of one conversation after another."""

    def __init__(self, report: dict):
        self.conv_id, self.place = report["conv_id"], 0

    def line(self, role: str, text: str) -> Iterator[dict]:
        yield {"conv_id": self.conv_id, "place": self.place, "role": role, "text": text}
        self.place += 1

    def end(self) -> Iterator[dict]:
        return iter(())


class _Digests:
    """Digests the repaired turns of one conversation after another."""

    def __init__(self, report: dict):
        self.report, self.sha, self.mark = report, hashlib.sha256(), ""

    def line(self, role: str, text: str) -> Iterator[dict]:
        self.sha.update(f"{self.mark}{role}:{text}".encode())
        self.mark = "\n"
        return iter(())

    def end(self) -> Iterator[dict]:
        yield self.report | {"repaired_sha256": self.sha.hexdigest()}


def _rewrite(turns: DataFrame, repairs: DataFrame, columns: str, writer: type) -> DataFrame:
    """Bring each conversation's report before its turns, in order, and write the edited turns as they pass."""
    marked = _marked(turns)
    report = F.struct(*repairs.columns)
    none = F.lit(None)
    given = marked.select("conv_id", F.lit(1).alias("part"), "turn", "digest", "role", "text",
                          none.cast(repairs.schema).alias("report"))
    heads = repairs.select("conv_id", F.lit(0).alias("part"), none.cast("long").alias("turn"), none.cast("binary").alias("digest"),
                           none.cast("string").alias("role"), none.cast("string").alias("text"), report.alias("report"))
    ordered = heads.unionByName(given).repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", F.asc_nulls_first("turn"), "digest").select("report", "role", "text")
    types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in (part.split() for part in columns.split(", "))])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        current, row = None, {}
        edits: Iterator[tuple[str, bool]] = iter(())

        def insert() -> str:
            """Write inserted turns; return the role of the next given turn, empty if it goes."""
            for role, has_text in edits:
                if has_text:
                    return role
                out.extend(current.line(role, ""))
            return ""

        def roles() -> Iterator[str]:
            while True:
                yield row["role"]

        for batch in batches:
            for row in batch.to_pylist():
                if row["report"] is not None:
                    if current is not None:
                        insert()
                        out.extend(current.end())
                    current, edits = writer(row["report"]), edited_turns(row["report"]["audit"], roles())
                    continue
                role = insert()
                if role:
                    out.extend(current.line(role, row["text"]))
            yield pa.RecordBatch.from_pylist(out, schema)
            out.clear()
        if current is not None:
            insert()
            out.extend(current.end())
            yield pa.RecordBatch.from_pylist(out, schema)

    return ordered.mapInArrow(rewrite, columns)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns (conv_id, turn, role, text)``.

    Returns ``conv_id, gaps`` (missing turn numbers), ``blank, duplicate, truncated`` (turns by first
    fault), ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and ``audit``.  Blank and
    duplicate turns are always deleted; truncated ones may stay at a price.

    Turns without a number come first, turns with equal numbers are ordered by their digests, null
    roles and texts count as one space, other columns are ignored and rows without a
    ``conv_id`` are left out.  ``conversations`` may name further ids, which are reported as empty.
    """
    folder = run_dir(turns.sparkSession, "repairs")
    faults = write_parquet(conversation_faults(_marked(turns)), f"{folder}/faults")
    repairs = find_repairs(faults, learn_rules(faults.select("symbols")))
    if conversations is not None:
        ids = conversations.select("conv_id").where("conv_id is not null").distinct()
        repairs = ids.join(repairs, "conv_id", "left").select(
            "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*COUNTS, "cost")],
            F.coalesce("audit", F.lit("")).alias("audit"))
    return write_parquet(repairs, f"{folder}/repairs")
