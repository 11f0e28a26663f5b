"""The prefix trie of conversations, by truncation peeling.

Conversations that begin with the same turns share the nodes of those turns.  The trie is
peeled from its deepest turns: conversations that end at a node merge with the nodes that
survive there from below, the node is complete, its last turn is stripped, and what remains
is regrouped under the parent.  Nodes are found and aggregated in this one pass.

To do this without one shuffle for each depth, conversations are first sorted by their path,
the digests of their turns.  Equal beginnings then lie next to each other, and a task peels its
range of paths while it reads them, with one open node for each depth.  Only nodes on the first
and the last path of a range can belong to several ranges.  They are peeled a second time, all
ranges together; these are at most two paths for each task, however large the corpus is.  A
beginning that very many conversations share is thus spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.sources.storage import run_dir, write_parquet

IDS_PER_PIECE = 50_000
BATCH_ROWS = 10_000
WAITING_ROWS = 50_000
RANGE_COLUMNS = "range_no long, side int, piece int, digest binary, bytes long"
NODE_COLUMNS = ("depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                "saved_tokens long, ends_sha256 string, key binary, parent_key binary")
PARTIAL_COLUMNS = f"{NODE_COLUMNS}, ends string, {RANGE_COLUMNS}"


class _Node:
    """An open node: what has merged into it so far."""

    __slots__ = ("digest", "key", "bytes", "convs", "low", "children", "leaves", "saved", "ends", "waiting", "asked")

    def __init__(self, digest: bytes, key: bytes, size: int):
        self.digest, self.key, self.bytes = digest, key, size
        self.convs = self.children = self.leaves = self.saved = 0
        self.low: int | None = None
        self.ends: list[str] = []
        self.waiting: list[dict] = []  # children that need this node's smallest member
        self.asked = False  # whether children were sent on without it

    def meet(self, low: int | None) -> None:
        if low is not None and (self.low is None or low < self.low):
            self.low = low


class _Peeler:
    """The open nodes of one path, and the rows of the nodes that are complete."""

    def __init__(self) -> None:
        self.path = [_Node(b"", b"", 0)]
        self.rows: list[dict] = []

    def open(self, digest: bytes, size: int) -> None:
        key = hashlib.blake2b(self.path[-1].key + digest, digest_size=16).digest()
        self.path.append(_Node(digest, key, size))

    def strip(self, ends_sha256: str | None = None) -> None:
        """Complete the deepest node and merge it into its parent."""
        node = self.path.pop()
        depth = len(self.path)
        saved = node.saved + (node.convs - 1) * node.bytes
        leaves = node.leaves if node.children else 1
        row = {"depth": depth, "conv_id": node.low, "n_convs": node.convs, "n_children": node.children,
               "n_leaves": leaves, "saved_tokens": saved,
               "ends_sha256": ends_sha256 or hashlib.sha256(",".join(node.ends).encode()).hexdigest()}
        if node.asked:
            row["key"] = node.key
        for child in node.waiting:
            child["parent_conv_id"] = node.low
        self.rows += node.waiting
        if not depth:
            self.rows.append(row)
            return
        parent = self.path[-1]
        parent.convs += node.convs
        parent.meet(node.low)
        parent.children += 1
        parent.leaves += leaves
        parent.saved += saved
        parent.waiting.append(row)
        if len(parent.waiting) >= WAITING_ROWS:
            self.send_on(parent)

    def send_on(self, node: _Node) -> None:
        """Let the children of ``node`` go before its smallest member is known; they keep its key."""
        for child in node.waiting:
            child["parent_key"] = node.key
        self.rows += node.waiting
        node.waiting, node.asked = [], True


def _partial_rows(nodes: list[_Node], range_no: int, side: int) -> Iterator[dict]:
    """The open nodes of one path, root first, with their members' ids in pieces of bounded length."""
    for depth, node in enumerate(nodes):
        for piece in range(max(1, -(-len(node.ends) // IDS_PER_PIECE))):
            row = {"range_no": range_no, "side": side, "depth": depth, "piece": piece, "digest": node.digest,
                   "bytes": node.bytes, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0,
                   "ends": ",".join(node.ends[piece * IDS_PER_PIECE:(piece + 1) * IDS_PER_PIECE])}
            if not piece:
                row |= {"conv_id": node.low, "n_convs": node.convs, "n_children": node.children,
                        "n_leaves": node.leaves, "saved_tokens": node.saved}
            yield row


def _batches(rows: list[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(rows[start:start + BATCH_ROWS], schema)


def _peel_range(schema: pa.Schema):
    """Peel one range of sorted conversations; nodes on its first and last path come out as partial rows."""

    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        peeler, range_no = _Peeler(), TaskContext.get().partitionId()
        first: list[_Node] = []  # the nodes of the first path; those already stripped keep their values
        open_first = 0  # how many of them are still open, the root included
        seen = False
        for batch in batches:
            ids, digests, sizes = (batch.column(n).to_pylist() for n in ("conv_id", "digests", "sizes"))
            for conv_id, path, lengths in zip(ids, digests, sizes):
                shared = 0
                for node, digest in zip(peeler.path[1:], path):
                    if node.digest != digest:
                        break
                    shared += 1
                while len(peeler.path) > shared + 1:
                    if len(peeler.path) == open_first:
                        peeler.send_on(peeler.path[-1])
                        peeler.path.pop()
                        open_first -= 1
                    else:
                        peeler.strip()
                for digest, size in zip(path[shared:], lengths[shared:]):
                    peeler.open(digest, size)
                if not seen:
                    seen, first, open_first = True, list(peeler.path), len(peeler.path)
                last = peeler.path[-1]
                last.convs += 1
                last.meet(conv_id)
                last.ends.append(str(conv_id))
            if len(peeler.rows) >= BATCH_ROWS:
                yield from _batches(peeler.rows, schema)
                peeler.rows = []
        if seen:
            for node in peeler.path:
                peeler.send_on(node)
            if open_first < len(first):
                shell = [_Node(n.digest, n.key, n.bytes) for n in first[:open_first]]
                peeler.rows += _partial_rows(shell + first[open_first:], range_no, 0)
            peeler.rows += _partial_rows(peeler.path, range_no, 1)
            yield from _batches(peeler.rows, schema)

    return peel


class _Digest:
    """Joins pieces of a list of ids into one SHA-256 without holding the list."""

    def __init__(self) -> None:
        self.sha, self.empty = hashlib.sha256(), True

    def add(self, text: str) -> None:
        if text:
            self.sha.update((text if self.empty else f",{text}").encode())
            self.empty = False


def _merge_ranges(schema: pa.Schema):
    """Peel the partial rows of all ranges, in path order."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        peeler, ends = _Peeler(), [_Digest()]
        peeler.path[0].asked = True
        seen = False
        for batch in batches:
            for row in batch.to_pylist():
                seen, depth = True, row["depth"]
                if depth and (len(peeler.path) <= depth or peeler.path[depth].digest != row["digest"]):
                    while len(peeler.path) > depth:
                        peeler.strip(ends.pop().sha.hexdigest())
                    peeler.open(row["digest"], row["bytes"])
                    peeler.path[-1].asked = True
                    ends.append(_Digest())
                node = peeler.path[depth]
                node.convs += row["n_convs"]
                node.meet(row["conv_id"])
                node.children += row["n_children"]
                node.leaves += row["n_leaves"]
                node.saved += row["saved_tokens"]
                ends[depth].add(row["ends"])
            yield from _batches(peeler.rows, schema)
            peeler.rows = []
        while seen and peeler.path:
            peeler.strip(ends.pop().sha.hexdigest())
        yield from _batches(peeler.rows, schema)

    return merge


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, digests, sizes``: each conversation's turns in order, as digests and text lengths in bytes."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"),
        F.unhex(F.md5(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8"))).alias("digest"),
        F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return listed.select("conv_id", F.col("t.digest").alias("digests"), F.col("t.size").alias("sizes"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix trie of ``turns (conv_id, turn, role, text)``, with what it stands for.

    A node is a distinct sequence of first turns (role and text); conversations that start with it
    are its members.  ``conversations`` may name further ids: conversations without turns, members of
    the root only.  Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (the parent's
    smallest member), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the subtree),
    ``saved_tokens`` (bytes of text that sharing saves in the subtree) and ``ends_sha256`` (digest of the
    comma-joined ids of the members that end here).

    Turns without a number come first; rows of one conversation with equal numbers are ordered by
    their digests.  A null role or text counts as empty, other columns are ignored, rows
    without a ``conv_id`` are left out, and an empty table has no nodes.  Memory holds the digests of one
    conversation and of one path, never texts.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "trie")
    ordered = _paths(turns, conversations).repartitionByRange("digests", "conv_id").sortWithinPartitions("digests", "conv_id")
    partial = write_parquet(_arrow_map(ordered, _peel_range, PARTIAL_COLUMNS), f"{folder}/ranges")
    complete = partial.where("range_no is null").select(*_names(NODE_COLUMNS))
    cut = partial.where("range_no is not null").repartition(1).sortWithinPartitions("range_no", "side", "depth", "piece")
    merged = write_parquet(_arrow_map(cut, _merge_ranges, NODE_COLUMNS), f"{folder}/merged")
    nodes = complete.unionByName(merged)
    parents = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.coalesce("parent_conv_id", "found").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _names(columns: str) -> list[str]:
    return [part.split()[0] for part in columns.split(", ")]


def _arrow_map(df: DataFrame, make, columns: str) -> DataFrame:
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (part.split() for part in columns.split(", "))])
    return df.mapInArrow(make(schema), columns)
