"""A trie of conversations by their turns, which shows what beginnings they share.

Each turn has a 128-bit hash of its role, text and place, and a beginning is known by the sum of its turns'
hashes. A task keeps the conversations that it meets in a z-fast trie. A node of this trie stands for a
whole stretch of turns without branches. It is found by the id of one beginning in that stretch, the one
whose depth is divisible by the highest power of two. So the node at which a conversation leaves the trie
is found by a binary search over depths. Conversations are inserted in batches, and after each batch
the stretches are expanded into single turns, which are merged between tasks by their ids.

Sums over subtrees need no walk up the tree. Every node belongs to its smallest member, and a conversation
owns the last turns of its own path. What it owns and what it reuses are thus two numbers, and a
node's sums follow from those of its members, which a second pass through the tries adds up.

A null role or text is empty, and null turns come first. Turns that tie are ordered by their hashes, and
repeated rows are turns each. Rows without a conversation id are left out. An empty table gives no rows.
Other columns are ignored. A conversation of any length is handled in pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.llm.tables import numbered, saved

WORD = r"[^\x20\x09-\x0D]+"
#: Turns of a conversation that are handled at a time, and turns that a task's trie holds at most before it is expanded.
PIECE, BATCH = 4096, 300_000
#: Ids of beginnings, as two columns. The empty beginning is all zeros.
ID = ["a", "b"]
#: What is known of a node's smallest member: its id, the words it reuses from others, the depth from which it owns its path, and who owns the node above.
OWNER = "struct<conv_id:long,reused:long,top:long,above:long>"


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -1 << ((low ^ high).bit_length() - 1)


class _Node:
    """The beginnings at depths above ``low`` and up to ``high`` of one sequence, with no branch between them."""

    __slots__ = ("ids", "words", "start", "low", "high", "parent", "members", "owner", "reused", "leaves")

    def __init__(self, ids: list, words: list, start: int, low: int, high: int, parent: _Node | None):
        self.ids, self.words, self.start, self.low, self.high, self.parent = ids, words, start, low, high, parent
        self.members, self.owner, self.reused, self.leaves = 0, None, 0, 0

    def add(self, members: int, owner: tuple, reused: int, leaves: int) -> None:
        self.members += members
        self.reused += reused
        self.leaves += leaves
        if self.owner is None or owner[0] < self.owner[0]:
            self.owner = owner


class ZFastTrie:
    """A z-fast trie of sequences, each given by the ids of its beginnings from the empty (or an earlier) one on."""

    def __init__(self) -> None:
        self.nodes: list[_Node] = []
        self.handles: dict[tuple, _Node] = {}  # by the id at the node's fattest depth
        self.edges: dict[tuple, _Node] = {}  # by the id at the node's first depth
        self.turns = 0

    def _register(self, node: _Node) -> None:
        self.handles[node.ids[fattest(node.low, node.high)]] = node
        self.edges[node.ids[node.low + 1]] = node

    def locate(self, ids: list) -> tuple[_Node | None, _Node | None]:
        """The deepest node that a sequence holds whole, and the node that it leaves midway, if any."""
        low, high, deepest = 0, len(ids) - 1, None
        while low < high:
            depth = fattest(low, high)
            node = self.handles.get(ids[depth])
            if node is None:
                high = depth - 1
            elif node.high < len(ids) and node.ids[node.high] == ids[node.high]:
                low, deepest = node.high, node
            else:
                return node.parent, node
        return deepest, self.edges.get(ids[low + 1]) if low + 1 < len(ids) else None

    def _add(self, ids: list, words: list, start: int, low: int, parent: _Node | None) -> _Node:
        node = _Node(ids, words, start, low, len(ids) - 1, parent)
        self.nodes.append(node)
        self._register(node)
        return node

    def _split(self, node: _Node, depth: int) -> _Node:
        upper = _Node(node.ids, node.words, node.start, node.low, depth, node.parent)
        node.low, node.parent = depth, upper
        self.nodes.append(upper)
        self._register(upper)
        self._register(node)
        return upper

    def insert(self, ids: list, words: list, start: int) -> _Node:
        """The node at which a sequence of at least one turn ends, made if need be."""
        last = len(ids) - 1
        whole, left = self.locate(ids)
        self.turns += last
        if left is None:
            return whole if whole and whole.high == last else self._add(ids, words, start, whole.high if whole else 0, whole)
        low, high = left.low + 1, min(left.high, last)
        while low < high:  # the last depth at which both are alike
            middle = (low + high + 1) // 2
            low, high = (middle, high) if left.ids[middle] == ids[middle] else (low, middle - 1)
        upper = self._split(left, low)
        return upper if low == last else self._add(ids, words, start, low, upper)

    def expand(self) -> pa.RecordBatch:
        """One row for each beginning, with the sums of all members inserted below it."""
        for node in sorted(self.nodes, key=lambda n: -n.high):
            if node.parent:
                node.parent.add(node.members, node.owner, node.reused, node.leaves)
        ids = [i for n in self.nodes for i in n.ids[n.low + 1 : n.high + 1]]
        above = [i for n in self.nodes for i in n.ids[n.low : n.high]]
        times = np.array([n.high - n.low for n in self.nodes], np.int64)
        owner = [pa.array([n.owner[k] for n in self.nodes], pa.int64()) for k in range(4)]
        rows = pa.array(np.repeat(np.arange(len(times)), times))
        columns = {
            "a": pa.array([i[0] for i in ids], pa.int64()), "b": pa.array([i[1] for i in ids], pa.int64()),
            "above_a": pa.array([i[0] for i in above], pa.int64()), "above_b": pa.array([i[1] for i in above], pa.int64()),
            "depth": pa.array([n.start + d for n in self.nodes for d in range(n.low + 1, n.high + 1)], pa.int64()),
            "before": pa.array([w for n in self.nodes for w in n.words[n.low : n.high]], pa.int64()),
            "owner": pa.StructArray.from_arrays(owner, ["conv_id", "reused", "top", "above"]).take(rows),
        }
        for name in ("members", "reused", "leaves"):
            columns[name] = pa.array([getattr(n, name) for n in self.nodes], pa.int64()).take(rows)
        return pa.RecordBatch.from_pydict(columns)


def _expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = ZFastTrie()
    for batch in batches:
        turns = batch.column("turns").flatten()
        sums = [turns.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("x", "y", "words")]
        ends = np.cumsum(batch.column("turns").value_lengths().to_numpy(zero_copy_only=False)).tolist()
        first = 0
        for row, end in zip(batch.drop_columns(["turns"]).to_pylist(), ends, strict=True):
            x, y, words = (np.cumsum(np.concatenate(([before], s[first:end]))).tolist() for s, before in zip(sums, (row["x"], row["y"], row["words"]), strict=True))
            first = end
            owner = (row["conv_id"], row["reused"], row["top"], row["above"])
            trie.insert(list(zip(x, y, strict=True)), words, row["start"]).add(1, owner, row["reused"], row["leaf"])
            if trie.turns >= BATCH:
                yield trie.expand()
                trie = ZFastTrie()
    if trie.nodes:
        yield trie.expand()


def _beginnings(pieces: DataFrame) -> DataFrame:
    """Every distinct beginning of at least one turn, merged from the tries of all tasks."""
    parts = pieces.mapInArrow(_expanded, f"a long, b long, above_a long, above_b long, depth long, before long, owner {OWNER}, members long, reused long, leaves long")
    same = [F.first(c).alias(c) for c in ("above_a", "above_b", "depth", "before")]
    return parts.groupBy(*ID).agg(*same, F.min("owner").alias("owner"), *(F.sum(c).alias(c) for c in ("members", "reused", "leaves")))


def _wrapped(total: Column) -> Column:
    """An exact sum as the 64-bit integer that it overflows to."""
    rest = F.pmod(total, F.lit(Decimal(2**64)))
    return F.when(rest >= F.lit(Decimal(2**63)), rest - F.lit(Decimal(2**64))).otherwise(rest).cast("long")


def _pieces(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations in pieces with what comes before each, and one row for each conversation with turns: its last id and words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("r"), F.xxhash64(text, role, F.lit(1)).alias("s"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")
    )
    placed = numbered(hashed, "conv_id", ["turn", "r", "s"], "conversation-trie").select(
        "conv_id", F.floor(F.col("place") / PIECE).alias("piece"), "place", F.xxhash64("place", "r", "s").alias("x"), F.xxhash64("s", "r", "place").alias("y"), "words"
    )
    sums = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("x", "y")]
    found = saved(
        placed.groupBy("conv_id", "piece").agg(F.array_sort(F.collect_list(F.struct("place", "x", "y", "words"))).alias("turns"), *sums, F.sum("words").alias("words")), "conversation-trie"
    )
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(Decimal(0))
    before = found.select(
        "conv_id", "piece", *(_wrapped(F.coalesce(F.sum(c).over(earlier), zero)).alias(c) for c in ("x", "y")), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words")
    )
    whole = found.groupBy("conv_id").agg(*(_wrapped(F.sum(c)).alias(i) for c, i in zip(("x", "y"), ID, strict=True)), F.sum("words").alias("words"))
    return found.select("conv_id", "piece", (F.col("piece") * PIECE).alias("start"), "turns").join(before, ["conv_id", "piece"]), whole


def _owners(nodes: DataFrame, least: DataFrame) -> DataFrame:
    """For every conversation that owns nodes: ``reused``, ``top``, ``above`` and ``leaf``, whether it owns a childless one.

    ``least`` is the root's owner. A node above may have a large part of all nodes below it. Those with more
    than a thousandth are fewer than a thousand, and are broadcast.
    """
    children = nodes.groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count("*").alias("children"))
    root = least.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.col("least").alias("above"))
    parents = saved(nodes.select(*ID, F.col("owner.conv_id").alias("above")).union(root).join(children, ID, "left"), "conversation-trie")
    lone = parents.where("children is null").select(*ID, F.lit(1).alias("leaf"))
    tops = nodes.join(lone, ID, "left").groupBy(F.col("owner.conv_id").alias("conv_id")).agg(
        F.min(F.struct("depth", "before", "above_a", "above_b")).alias("top"), F.coalesce(F.max("leaf"), F.lit(0)).alias("leaf")
    )
    tops = saved(tops.select("conv_id", F.col("top.before").alias("reused"), F.col("top.depth").alias("top"), F.col("top.above_a").alias("a"), F.col("top.above_b").alias("b"), "leaf"), "conversation-trie")
    crowded = parents.where(F.col("children") * 1000 > nodes.count()).select(*ID, "above")
    busy = tops.join(F.broadcast(crowded), ID)
    others = tops.join(F.broadcast(crowded), ID, "left_anti").join(parents.where("children is not null").select(*ID, "above"), ID)
    return busy.unionByName(others).select("conv_id", "reused", "top", "above", "leaf")


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each run of rows with one id: of their conversation ids, joined by commas."""
    now, found = None, None
    for batch in batches:
        done = []
        for a, b, member in zip(*(batch.column(c).to_pylist() for c in (*ID, "conv_id")), strict=True):
            if (a, b) == now:
                found.update(b",%d" % member)
                continue
            if now:
                done.append((*now, found.hexdigest()))
            now, found = (a, b), hashlib.sha256(b"%d" % member)
        yield _hashes(done)
    if now:
        yield _hashes([(*now, found.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"a": a, "b": b, "ends": ends} for a, b, ends in rows], pa.schema({"a": pa.int64(), "b": pa.int64(), "ends": pa.string()}))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``), the empty one included.

    Columns: ``conv_id``, its smallest member; ``depth``, its turns; ``parent_conv_id``; ``n_convs``, its members; ``n_children``;
    ``n_leaves``, the childless beginnings below it or itself; ``saved_tokens``, the words that members need not repeat
    below it; ``ends_sha256``, the hash of the ids of members that end there. ``conversations`` may name more ids, without turns.
    """
    pieces, whole = _pieces(turns)
    named = whole.select("conv_id")
    if conversations is not None:
        named = named.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    members = saved(named.join(whole, "conv_id", "left").select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in (*ID, "words"))), "conversation-trie")

    nothing = [F.lit(0).cast("long").alias(c) for c in ("reused", "top", "above", "leaf")]
    first = saved(_beginnings(pieces.select("*", *nothing)), "conversation-trie")
    owners = _owners(first, members.agg(F.min("conv_id").alias("least")))
    known = saved(
        members.join(owners, "conv_id", "left").select("conv_id", *ID, F.coalesce("reused", "words").alias("reused"), "top", "above", F.coalesce("leaf", F.lit(0)).cast("long").alias("leaf")),
        "conversation-trie",
    )
    nodes = saved(_beginnings(pieces.join(known.drop(*ID), "conv_id")), "conversation-trie")

    zero = F.lit(0).cast("long")
    root = known.agg(
        F.min(F.struct("conv_id", "reused", "top", "above")).alias("owner"), F.count("*").alias("members"), F.sum("reused").alias("reused"), F.greatest(F.sum("leaf"), F.lit(1)).alias("leaves")
    ).where("members > 0").withColumns({"a": zero, "b": zero, "depth": zero, "before": zero})
    children = nodes.groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count("*").alias("children"))
    # A task reads the members of a beginning one after the other, and holds none of them.
    ends = known.select(*ID, "conv_id").repartition(*ID).sortWithinPartitions(*ID, "conv_id").mapInArrow(_hash_members, "a long, b long, ends string")
    owner = F.col("owner.conv_id")
    return (
        nodes.select(root.columns).union(root).join(children, ID, "left").join(ends, ID, "left").select(
            owner.alias("conv_id"),
            "depth",
            F.when(F.col("depth") == 0, None).when(F.col("depth") > F.col("owner.top"), owner).otherwise(F.col("owner.above")).alias("parent_conv_id"),
            F.col("members").alias("n_convs"),
            F.coalesce("children", zero).alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            (F.col("reused") - F.col("owner.reused") - (F.col("members") - 1) * F.col("before")).alias("saved_tokens"),
            F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
