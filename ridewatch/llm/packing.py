"""Best-fit packing of tokenised documents into training sequences.

Each task tokenises its share of the documents and packs it by vector best-fit: a sequence has a
capacity for tokens, for documents and for attention cost (the sum of squared lengths), and a piece
goes where every capacity holds it and the sequence left over scores best, either by the smallest
weighted norm of what stays free or by the largest weighted dot product with it. Pieces are placed
in order of falling length. Nothing is shuffled: a task leaves at most a few sequences part-filled.

A null text is an empty document, which is its end token alone. Repeated rows are packed each.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.tables import slices

#: How byte_bpe_50k splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0


@dataclass(frozen=True)
class Capacity:
    """What a sequence may hold, and how much each capacity weighs in choosing one.

    The defaults for documents and attention cost never bind below ``tokens``.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: float | None = None
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)
    choose: str = "norm"

    @property
    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or float(self.tokens) ** 2])


@cache
def _encoder(folder: str | None):
    """Token ids of a text. tiktoken gives the ids of the tokenizers file, several times faster."""
    import tiktoken
    from tokenizers import Tokenizer

    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    slow: list[Tokenizer] = []

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # its pattern engine gives up on white space of about a million characters
            if not slow:
                slow.append(Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")))
                slow[0].encode_special_tokens = True
            return np.array(slow[0].encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no piece may be longer than the token capacity."""
    limits, weights = capacity.limits, np.array(capacity.weights)
    scale = weights / limits**2
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, number = np.empty((3, 1024)), np.empty(1024, np.int64)  # of the open sequences
    n_open = opened = 0
    least = lengths.min(initial=capacity.tokens)
    for i in order.tolist():
        size = float(lengths[i])
        need = np.array([size, 1.0, size * size])
        now = free[:, :n_open]
        fits = np.flatnonzero((now >= need[:, None]).all(0))
        if len(fits):
            left = now[:, fits]
            k = fits[np.argmax(scale * need @ left) if capacity.choose == "dot" else np.argmin(scale @ (left - need[:, None]) ** 2)]
        else:
            if n_open == free.shape[1]:
                free, number = np.concatenate((free, np.empty_like(free)), 1), np.concatenate((number, np.empty_like(number)))
            k, n_open, opened = n_open, n_open + 1, opened + 1
            free[:, k], number[k] = limits, opened - 1
        sequence[i], offset[i] = number[k], limits[0] - free[0, k]
        free[:, k] -= need
        if free[0, k] < least or free[1, k] < 1:  # full: the last open one takes its place
            n_open -= 1
            free[:, k], number[k] = free[:, n_open], number[n_open]
    return sequence, offset


def pack_documents(docs: DataFrame, capacity: Capacity = Capacity(), tokenizer_dir: str | None = None, with_ids: bool = False, max_tokens: int = 16 << 20) -> DataFrame:
    """Tokenise, cut and pack: one row per piece, with its ids if asked for.

    A document longer than a sequence is cut so that only its first piece is shorter than one.
    ``max_tokens`` bounds what a task gathers before it packs; more makes sequences fuller.
    """
    limits = capacity.limits
    if limits[2] < float(capacity.tokens) ** 2 and capacity.attention is not None:
        longest = min(capacity.tokens, int(np.sqrt(capacity.attention)))  # a piece must fit alone
    else:
        longest = capacity.tokens

    def flush(rows: list[tuple], base: int) -> tuple[pa.RecordBatch, int]:
        doc, piece, start, length, crc, ids = map(list, zip(*rows, strict=True))
        sequence, offset = best_fit(np.array(length), capacity)
        columns = [pa.array(doc, id_type), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc, sequence + base, offset))]
        if with_ids:
            columns.append(pa.array(ids, pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(columns, names=names), base + int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rows, held, base = _encoder(tokenizer_dir), [], 0, TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(text.as_py() or ""), END_ID).astype("<u4")
                start = 0
                end = len(ids) % longest or longest
                piece = 0
                while start < len(ids):
                    part = ids[start:end]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.tobytes()), part.astype(np.int32) if with_ids else None))
                    start, end, piece = end, end + longest, piece + 1
                held += len(ids)
                if held >= max_tokens or len(rows) >= 1 << 15:
                    out, base = flush(rows, base)
                    rows, held = [], 0
                    yield out
        if rows:
            yield flush(rows, base)[0]

    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids]
    kinds = [docs.schema["doc_id"].dataType.simpleString(), "int", *["long"] * 5, *["array<int>"] * with_ids]
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))
