"""Benchmark decontamination: find and remove benchmark passages in training text.

Every run of ``window`` words of a benchmark item is hashed, and so is the whole of a shorter item.
The hashes are broadcast; each document's words are scanned once, and a matching hash counts only
after the words themselves were compared. Words are runs of letters, digits and non-ASCII
characters with A-Z lower-cased, so punctuation and line breaks don't hide a passage.

Null and empty texts have no words and no hits. Repeated benchmark items count once. An item
without an id marks words but is not listed. An empty benchmark leaves every document clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.tables import slices
from ridewatch.llm.words import ALNUM, Words, hash_words, window_hashes

WINDOW = 10
#: Bytes of windows in one broadcast; a larger benchmark is split into several, and all their hits count together.
MAX_BROADCAST_BYTES = 64 << 20
_FILTER_BITS = 20


@dataclass
class WindowIndex:
    """Benchmark windows by number of words: sorted hashes, with texts and items beside them."""

    sizes: dict[int, tuple[np.ndarray, list[bytes], list[list[str]]]] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: list) -> WindowIndex:
        by_size: dict[int, dict] = {}
        for size, hashed, text, items in rows:
            by_size.setdefault(size, {})[(np.int64(hashed).view(np.uint64), bytes(text))] = items
        index = cls()
        for size, found in by_size.items():
            keys = sorted(found)
            index.sizes[size] = (np.array([k[0] for k in keys], np.uint64), [k[1] for k in keys], [found[k] for k in keys])
        return index

    def search(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in an occurrence of a window, and the items found by row."""
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for size, (hashes, texts, owners) in self.sizes.items():
            seen = window_hashes(words.hashes, size)
            passes = np.zeros(1 << _FILTER_BITS, np.bool_)
            shift = np.uint64(64 - _FILTER_BITS)
            passes[hashes >> shift] = True
            at = np.flatnonzero(passes[seen >> shift])
            place = np.searchsorted(hashes, seen[at])
            same = hashes[np.minimum(place, len(hashes) - 1)] == seen[at]
            at, place = at[same], place[same]
            row = np.searchsorted(words.first, at, "right") - 1
            whole = at + size <= words.first[row + 1]
            for i, k, r in zip(at[whole].tolist(), place[whole].tolist(), row[whole].tolist(), strict=True):
                text = words.text(i, i + size)
                while k < len(hashes) and hashes[k] == seen[i]:
                    if texts[k] == text:
                        edges[i] += 1
                        edges[i + size] -= 1
                        items.setdefault(r, set()).update(owners[k])
                    k += 1
        return np.cumsum(edges)[:-1] > 0, items


def _item_windows(size: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hash_words(batch.column("text"), ALNUM)
            out: list[tuple] = []
            for item, a, b in zip(batch.column("item_id").to_pylist(), words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                n = min(size, b - a)
                if n:
                    hashed = window_hashes(words.hashes[a:b], n).view(np.int64)
                    out += [(n, int(h), words.text(a + i, a + i + n), item) for i, h in enumerate(hashed)]
            columns = list(zip(*out, strict=True)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.string()), strict=True)],
                names=["size", "hash", "words", "item_id"],
            )

    return windows


def benchmark_indexes(benchmark: DataFrame, window: int = WINDOW, max_bytes: int = MAX_BROADCAST_BYTES) -> Iterator[WindowIndex]:
    """The benchmark's windows, in as many indexes as keep each within ``max_bytes``."""
    found = (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
        .mapInArrow(_item_windows(window), "size int, hash long, words binary, item_id string")
        .groupBy("size", "hash", "words")
        .agg(F.collect_set("item_id").alias("items"))
    )
    total = found.agg(F.sum(F.length("words") + 64 + 24 * F.size("items"))).first()[0] or 0
    parts = -(-total // max_bytes)
    for part in range(parts):
        yield WindowIndex.of(found.where(F.pmod(F.col("hash"), F.lit(parts)) == part).collect())


def find_benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_words, hits`` (positions of hit words) and ``items``."""
    context = docs.sparkSession.sparkContext

    def scan(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                words = hash_words(batch.column("text"), ALNUM)
                hit, items = index.value.search(words)
                before = batch.column("hits").to_pylist()
                known = batch.column("items").to_pylist()
                hits = []
                for r, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                    own = np.flatnonzero(hit[a:b]) if r in items else np.empty(0, np.int64)
                    hits.append(np.union1d(own, before[r]).astype(np.int32) if before[r] else own)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(np.diff(words.first), pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array([sorted(items.get(r, set()).union(k)) for r, k in enumerate(known)], pa.list_(pa.string()))],
                    names=["doc_id", "text", "n_words", "hits", "items"],
                )

        return run

    kind = docs.schema["doc_id"].dataType.simpleString()
    out = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    # Without a benchmark, an empty index still counts the words.
    for index in list(benchmark_indexes(benchmark, window, max_bytes)) or [WindowIndex()]:
        out = out.mapInArrow(scan(context.broadcast(index)), f"doc_id {kind}, text string, n_words long, hits array<int>, items array<string>")
    return out.drop("text")


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, hit words, items found, a digest of their ids, and whether any was found."""
    return find_benchmark_hits(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_hit_share: float = 0.5, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Cut every benchmark passage out of ``text``; drop documents of which more than ``max_hit_share`` was hit.

    Other columns are kept, and ``n_chars`` is brought up to date where there is one. A line break
    takes a passage's place, so that the text around it doesn't run together.
    """
    context = docs.sparkSession.sparkContext
    indexes = [context.broadcast(index) for index in benchmark_indexes(benchmark, window, max_bytes)]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hash_words(batch.column("text"), ALNUM)
            hit, rows = np.zeros(len(words.hashes), np.bool_), set()
            for index in indexes:  # all search the whole text, as passages of different indexes overlap
                found, items = index.value.search(words)
                hit |= found
                rows.update(items)
            if not rows:
                yield batch
                continue
            texts, keep = batch.column("text").to_pylist(), np.ones(batch.num_rows, np.bool_)
            offsets = np.concatenate(([0], np.cumsum([len((t or "").encode()) for t in texts])))
            for r in rows:
                a, b = words.first[r], words.first[r + 1]
                keep[r] = hit[a:b].mean() <= max_hit_share
                turns = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].astype(np.int8), [0]))))
                raw, parts, at = texts[r].encode(), [], 0
                for i, j in turns.reshape(-1, 2):
                    parts.append(raw[at : words.starts[a + i] - offsets[r]])
                    at = int(words.ends[a + j - 1] - offsets[r])
                texts[r] = b"\n".join([*parts, raw[at:]]).decode()
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type)).filter(pa.array(keep))

    out = docs.mapInArrow(clean, docs.schema) if indexes else docs
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
