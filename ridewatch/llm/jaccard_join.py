"""Exact join of near-duplicate texts in the metric space of Jaccard distance.

A document is the set of its distinct word shingles. Equal sets are merged first. Sets that are
similar enough share one of the anchors of each: its first shingles in an order that puts the most
common ones last. The least set at an anchor is the anchor's pivot, and all sets that share an anchor
with a pivot are its region, so every link lies inside some region.

Each set has a parity sketch: for each slot of a small bit field, whether an odd number of shingles
fall into it. Sketches of two sets differ in at most as many bits as the sets differ in shingles, so
they keep sets apart for certain and never hide a link. The join then takes three steps:

1. Each set whose sketch allows it is measured against one pivot. Those within the radius are linked.
2. Inside each region, sketches are compared between groups that are not linked yet. By the triangle
   inequality, only a window of sets at about the same distance from the pivot is looked at.
3. Texts are sent only for sets that step 2 leaves open, and are compared exactly.

Crowded regions are dealt in blocks, so no task holds a whole region and copies are never paired up.

Null and empty texts have an empty set and link with nothing. Texts shorter than a shingle are one
shingle as a whole. Rows without an id are returned as their own group and link with nothing. Rows
that repeat an id are joined each by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.components import connected_components
from ridewatch.llm.tables import saved, slices
from ridewatch.llm.words import SPACED, hash_words, mix, window_hashes

SHINGLE = 5
PERCENT = 80
#: Common shingles are looked for in about so many documents; they set the order of anchors, never the result.
ORDER_SAMPLE = 5_000
COMMON_SHARE = 1 / 250
#: Texts, or sketches, of a region that are compared at a time.
TEXT_BLOCK, SKETCH_BLOCK = 500, 4_000
#: The least size of a sketch in 64-bit words, at which distances from pivots are taken.
SKETCH_WORDS = 4


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = hash_words(texts, SPACED)
    grams = window_hashes(words.hashes, size)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        out.append(np.unique(grams[a : b - size + 1]) if b - a >= size else window_hashes(words.hashes[a:b], max(1, b - a)))
    return out


def set_key(members: np.ndarray) -> int:
    """A 64-bit hash of a set."""
    total = mix(members).sum(dtype=np.uint64) + np.uint64(len(members))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    step = max(1, docs.count() // ORDER_SAMPLE)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["shingle"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).select("text").mapInArrow(explode, "shingle long")
    # At most the mean size of a set, divided by the share: some hundred thousand shingles.
    common = sample.groupBy("shingle").count().where(F.col("count") >= ORDER_SAMPLE * COMMON_SHARE).select("shingle").toArrow()
    return np.sort(common["shingle"].to_numpy().view(np.uint64))


def _contains(members: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(members):
        return np.zeros(len(values), np.bool_)
    return members[np.minimum(np.searchsorted(members, values), len(members) - 1)] == values


def _shared(one: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """How many members of one set each of several non-empty sets has."""
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    return np.add.reduceat(_contains(one, np.concatenate(sets)).astype(np.int64), starts)


def parity_sketch(members: np.ndarray) -> np.ndarray:
    """For each slot, one bit: whether an odd number of members fall into it. There are about as many slots as members."""
    slots = 64 * SKETCH_WORDS
    while slots < len(members):
        slots *= 2
    odd = np.bincount((members & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def fold(sketches: np.ndarray, words: int) -> np.ndarray:
    """The same sketches (along the last axis) with fewer slots."""
    while sketches.shape[-1] > words:
        half = sketches.shape[-1] // 2
        sketches = sketches[..., :half] ^ sketches[..., half:]
    return sketches


def _bits_apart(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(one ^ others).sum(axis=-1, dtype=np.int64)


def _measure(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links of the sets of a block with their pivot."""
    keys, pivot = table["key"].to_numpy(), table["pivot"][0].as_py()
    sets = shingle_sets(table["text"], size)
    at = int(np.flatnonzero(keys == pivot)[0])
    shared = _shared(sets[at], sets)
    union = np.array([len(s) for s in sets]) + len(sets[at]) - shared
    near = (100 * shared >= percent * union) & (keys != pivot)
    return pa.table({"a": keys[near], "b": np.full(near.sum(), pivot, np.int64)})


class _Block:
    """Two blocks of a region, whose sets are compared by their sketches."""

    def __init__(self, table: pa.Table, percent: int):
        self.keys, self.classes, self.sizes, self.far = (table[c].to_numpy().copy() for c in ("key", "class", "n_shingles", "far"))
        self.percent = percent
        own, h, v = table["own"].to_numpy(), table["h"][0].as_py(), table["v"][0].as_py()
        sketches = [np.frombuffer(s, np.uint64) for s in table["sketch"].to_pylist()]
        words = np.array([len(s) for s in sketches])
        self.left, self.right = {}, {}
        for side, block in ((self.left, h), (self.right, v)):
            for w in np.unique(words[own == block]).tolist():
                rows = np.flatnonzero((own == block) & (words == w))
                rows = rows[np.argsort(self.far[rows], kind="stable")]
                side[w] = rows, np.stack([sketches[i] for i in rows.tolist()])

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each set with those of other classes that its sketch can't keep apart from it."""
        p, q = 100 - self.percent, 100 + self.percent
        for w, (rows, sketches) in self.left.items():
            for other, (partners, others) in self.right.items():
                words = min(w, other)
                ours, theirs, far = fold(sketches, words), fold(others, words), self.far[partners]
                for i, sketch in zip(rows.tolist(), ours, strict=True):
                    # Sets that link differ by at most this many shingles, so their distances from the pivot do too.
                    most = p * (self.sizes[i] + self.sizes[i] * 100 // self.percent + 1) // q
                    a, b = np.searchsorted(far, (self.far[i] - most, self.far[i] + most + 1))
                    near = partners[a:b]
                    apart = np.maximum(_bits_apart(sketch, theirs[a:b]), np.abs(self.sizes[near] - self.sizes[i]))
                    near = near[(q * apart <= p * (self.sizes[near] + self.sizes[i])) & (self.classes[near] != self.classes[i])]
                    if len(near):
                        yield i, near


def _open_sets(table: pa.Table, percent: int) -> pa.Table:
    """The sets of two blocks that may link with one of another class."""
    block = _Block(table, percent)
    found = np.zeros(table.num_rows, np.bool_)
    for i, near in block.candidates():
        found[i] = found[near] = True
    return table.select(["pivot", "key"]).filter(pa.array(found))


def _join_blocks(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links between the classes of sets of two blocks, as far as they connect them."""
    block = _Block(table, percent)
    given = block.classes.copy()
    sets = shingle_sets(table["text"], size)
    links = []
    for i, near in block.candidates():
        shared = _shared(sets[i], [sets[j] for j in near.tolist()])
        for j in near[100 * shared >= percent * (block.sizes[near] + len(sets[i]) - shared)].tolist():
            if block.classes[i] != block.classes[j]:
                links.append((given[i], given[j]))
                block.classes[block.classes == block.classes[j]] = block.classes[i]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _deal(regions: DataFrame, block: int) -> DataFrame:
    """Deal the sets of each region in blocks, and send each block to every pair ``h, v`` that it is part of."""
    sizes = regions.groupBy("pivot").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = regions.join(sizes, "pivot").withColumn("own", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    paired = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return paired.withColumn("h", F.least("own", "other")).withColumn("v", F.greatest("own", "other")).drop("other", "blocks")


def _compare_with_pivots(regions: DataFrame, percent: int) -> DataFrame:
    """``pivot, key, far, near``: bits between the smallest sketches, and whether the set may link with its pivot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far, apart = [], []
            for one, other in zip(batch.column("sketch").to_pylist(), batch.column("pivot_sketch").to_pylist(), strict=True):
                x, y = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                words = min(len(x), len(y))
                differing = fold(x, words) ^ fold(y, words)
                apart.append(int(np.bitwise_count(differing).sum()))
                far.append(int(np.bitwise_count(fold(differing, SKETCH_WORDS)).sum()))
            n, m = batch.column("n_shingles").to_numpy(), batch.column("pivot_size").to_numpy()
            least = np.maximum(np.array(apart, np.int64), np.abs(n - m))
            near = (100 + percent) * least <= (100 - percent) * (n + m)
            yield pa.RecordBatch.from_arrays([batch.column("pivot"), batch.column("key"), pa.array(far, pa.int64()), pa.array(near)], names=["pivot", "key", "far", "near"])

    return regions.mapInArrow(run, "pivot long, key long, far long, near boolean")


def near_duplicate_texts(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """One row per document: ``doc_id, n_shingles`` and ``component_id``, the least id reachable by links.

    Two documents link when their sets share at least ``percent`` of their union.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    common = spark.sparkContext.broadcast(_common_shingles(docs, size))
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text_id", "key", "n_shingles", "anchors", "sketch"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, counts, anchors, sketches = [], [], [], []
            for members in shingle_sets(batch.column("text"), size):
                n = len(members)
                known = _contains(common.value, members)
                first = n - -(-percent * n // 100) + 1 if n else 0
                keys.append(set_key(members) if n else None)
                counts.append(n)
                anchors.append(np.concatenate((members[~known], members[known]))[:first].view(np.int64))
                sketches.append(parity_sketch(members).tobytes())
            columns = [pa.array(keys, pa.int64()), pa.array(counts, pa.int64()), pa.array(anchors, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_id"), *columns], names=names)

    found = saved(docs.mapInArrow(describe, f"doc_id {kind}, text_id long, key long, n_shingles long, anchors array<long>, sketch binary"), "jaccard-join")
    linkable = found.where("doc_id is not null and key is not null")
    # One document stands for all that have the same set.
    keyed = saved(linkable.groupBy("key").agg(F.min(F.struct("doc_id", "text_id")).alias("least")).select("key", "least.*"), "jaccard-join")
    sets = linkable.join(keyed, ["key", "doc_id", "text_id"], "left_semi")
    anchored = sets.select("key", F.explode("anchors").alias("anchor"))
    pivots = anchored.groupBy("anchor").agg(F.min("key").alias("pivot"), F.max("key").alias("last")).where("pivot < last").select("anchor", "pivot")
    regions = saved(anchored.join(pivots, "anchor").select("pivot", "key").distinct(), "jaccard-join")

    sketches = saved(sets.join(regions.select("key").distinct(), "key", "left_semi").select("key", "n_shingles", "sketch").dropDuplicates(["key"]), "jaccard-join")
    of_pivots = sketches.select(F.col("key").alias("pivot"), F.col("n_shingles").alias("pivot_size"), F.col("sketch").alias("pivot_sketch"))
    compared = saved(_compare_with_pivots(regions.join(sketches, "key").join(of_pivots, "pivot"), percent), "jaccard-join")

    def texts(wanted: DataFrame) -> DataFrame:
        named = keyed.join(wanted.select("key").distinct(), "key", "left_semi")
        return docs.join(named, ["doc_id", "text_id"]).groupBy("doc_id", "text_id").agg(F.first("key").alias("key"), F.first("text").alias("text")).select("key", "text")

    # Every set is measured against one pivot, which is sent to all blocks of its sets.
    stars = saved(compared.where("near and key != pivot").groupBy("key").agg(F.min("pivot").alias("pivot")), "jaccard-join")
    blocks = stars.groupBy("pivot").agg(F.ceil(F.count("*") / TEXT_BLOCK).cast("int").alias("blocks"))
    members = stars.join(blocks, "pivot").select("pivot", "key", F.pmod(F.xxhash64("key"), "blocks").cast("int").alias("block"))
    centres = blocks.select("pivot", F.col("pivot").alias("key"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    measured = members.union(centres)
    links = saved(measured.join(texts(measured), "key").groupBy("pivot", "block").applyInArrow(lambda t: _measure(t, size, percent), "a long, b long"), "jaccard-join")

    # What is left are links between classes, in regions that hold more than one.
    # Both runs over links are short: the second one sees classes, not sets.
    classes = connected_components(links).select(F.col("id").alias("key"), F.col("component_id").alias("class"))
    sorted_out = compared.join(classes, "key", "left").select("pivot", "key", "far", F.coalesce("class", "key").alias("class"))
    mixed = sorted_out.groupBy("pivot").agg(F.min("class").alias("one"), F.max("class").alias("other")).where("one < other").select("pivot")
    rest = sorted_out.join(mixed, "pivot")
    sketched = _deal(rest, SKETCH_BLOCK).join(sketches, "key").groupBy("pivot", "h", "v")
    unsettled = saved(sketched.applyInArrow(lambda t: _open_sets(t, percent), "pivot long, key long").distinct(), "jaccard-join")
    dealt = _deal(rest.join(unsettled, ["pivot", "key"], "left_semi"), TEXT_BLOCK).join(sketches, "key")
    joined = dealt.join(texts(unsettled), "key").groupBy("pivot", "h", "v").applyInArrow(lambda t: _join_blocks(t, size, percent), "a long, b long")

    groups = connected_components(joined).select(F.col("id").alias("class"), F.col("component_id").alias("group"))
    classes = keyed.join(classes, "key", "left").select("key", F.coalesce("class", "key").alias("class"), "doc_id")
    classes = classes.join(groups, "class", "left").select("key", F.coalesce("group", "class").alias("class"), "doc_id")
    least = classes.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    named = classes.select("key", "class").join(least, "class").select("key", "component_id")
    return (
        found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("key")).alias("key"))
        .join(named, "key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """Drop every document that has a near duplicate with a smaller id; rows without an id stay."""
    dropped = near_duplicate_texts(docs, percent, size).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
