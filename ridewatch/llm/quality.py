"""Quality classifier: a linear support vector machine on naive Bayes features.

Features say which byte n-grams (one to three bytes, hashed) a text holds, and how repetitive it is
for its length: the share of distinct n-grams, by powers of two. Each is scaled by the
logarithm of how much more often good texts hold it than bad ones, and a hinge-loss model is fitted
to the scaled features by dual coordinate descent. A sigmoid fitted to held-back labelled texts
turns its margin into the probability that a text is good.

An empty or null text has no features and gets the score of a margin of zero. Without labels of both
classes there is nothing to learn, and every score is the share of good labels (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.tables import extended, slices
from ridewatch.llm.words import text_bytes

BITS = 16
MAX_GRAM = 3
#: The model is fitted on so many labelled documents at most, each with its whole text, as it is scored.
SAMPLE_DOCS = 12_000
#: Features that say the same of a text's repetitiveness, so that it weighs as much as its letters.
REPETITION = 8
FEATURES = (1 << BITS) + 64 * 64 * REPETITION


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashed n-grams at every place of a text, repeats included."""
    code = np.zeros(len(data), np.uint32)
    out = []
    for n in range(MAX_GRAM):
        code = code[: len(data) - n] * np.uint32(0x01000193) + data[n:] + np.uint32(1)
        out.append((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
        if len(data) <= n + 1:
            break
    return np.concatenate(out)


class Features:
    """Distinct hashed n-grams of one text after another, without sorting."""

    def __init__(self) -> None:
        self._last = np.zeros(1 << BITS, np.int64)

    def of(self, data: np.ndarray) -> np.ndarray:
        if not len(data):
            return np.empty(0, np.uint32)
        codes = _grams(data)
        places = np.arange(len(codes))
        self._last[codes] = places
        found = codes[self._last[codes] == places]
        kind = 64 * int(np.log2(len(codes))) + int(2 * np.log2(len(codes) / len(found)))
        return np.append(found, np.arange(kind * REPETITION, (kind + 1) * REPETITION, dtype=np.uint32) + np.uint32(1 << BITS))


@dataclass
class QualityModel:
    """``weights`` and squared ``scales`` by feature, and the sigmoid's slope and intercept."""

    weights: np.ndarray
    squares: np.ndarray
    slope: float
    intercept: float

    def margin(self, features: np.ndarray) -> float:
        norm = float(self.squares[features].sum())
        return float(self.weights[features].sum()) / norm**0.5 if norm > 0 else 0.0

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.intercept, -30, 30))))


def _descend(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, cost: float, epochs: int, seed: int) -> np.ndarray:
    """Dual coordinate descent for hinge loss on rows scaled to unit length."""
    w, alpha, rng = np.zeros(len(scale)), np.zeros(len(rows)), np.random.default_rng(seed)
    shrink = [1 / max(np.sqrt((scale[r] ** 2).sum()), 1e-12) for r in rows]
    for _ in range(epochs):
        for i in rng.permutation(len(rows)).tolist():
            if not len(rows[i]):
                continue
            unit = scale[rows[i]] * shrink[i]
            new = min(max(alpha[i] + 1 - y[i] * (w[rows[i]] @ unit), 0.0), cost)
            if new != alpha[i]:
                w[rows[i]] += (new - alpha[i]) * y[i] * unit
                alpha[i] = new
    return w


def _sigmoid(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method on smoothed targets."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, theta = np.stack([margins, np.ones_like(margins)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * theta)
        theta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(theta[0]), float(theta[1])


def fit_model(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, epochs: int = 8, smoothing: float = 1.0, seed: int = 7) -> QualityModel:
    """Fit on distinct features by text and whether each text is good."""
    size = FEATURES
    if not len(rows) or good.all() or not good.any():
        share = min(max(float(good.mean()) if len(rows) else 0.5, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(size), np.zeros(size), 0.0, float(np.log(share / (1 - share))))
    back = np.arange(len(rows)) % 5 == 0 if len(rows) >= 50 else np.zeros(len(rows), np.bool_)
    fit = np.flatnonzero(~back)
    held = np.flatnonzero(back) if back.any() and good[back].any() and not good[back].all() else fit
    counts = np.full((2, size), smoothing)
    for i in fit:
        counts[int(good[i]), rows[i]] += 1
    share = counts / counts.sum(1, keepdims=True)
    scale = np.log(share[1] / share[0])
    w = _descend([rows[i] for i in fit], np.where(good[fit], 1.0, -1.0), scale, cost, epochs, seed)
    model = QualityModel(w * scale, scale**2, 1.0, 0.0)
    model.slope, model.intercept = _sigmoid(np.array([model.margin(rows[i]) for i in held]), good[held])
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Learn from ``text`` of ``docs`` and ``quality`` (0 or 1) of ``labels``, joined on ``doc_id``."""
    sample = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(sample_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            rows = [features.of(data[a:b]).astype("<u4").tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("quality"), pa.array(rows, pa.binary())], names=["key", "quality", "features"])

    found = (
        docs.join(F.broadcast(sample), "doc_id")  # bounded by sample_docs
        .select(F.xxhash64("doc_id").alias("key"), F.col("quality").cast("int").alias("quality"), "text")
        .mapInArrow(run, "key long, quality int, features binary")
        .toArrow()
        .sort_by([("key", "ascending"), ("quality", "ascending")])
    )
    rows = [np.frombuffer(f.as_buffer(), "<u4") for f in found["features"]]
    return fit_model(rows, np.array(found["quality"].to_pylist(), np.int64) == 1)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The columns of ``docs`` with ``quality_score``, from ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, model = Features(), shared.value
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            scores = [model.score(features.of(data[a:b])) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "quality_score"])

    plain = docs.drop("quality_score")
    return plain.mapInArrow(run, extended(plain.schema, quality_score="double"))


def keep_good(docs: DataFrame, model: QualityModel, min_score: float) -> DataFrame:
    """Drop the documents that score below ``min_score``."""
    return score_quality(docs, model).where(F.col("quality_score") >= min_score).select(docs.columns)
