"""Near-duplicate embeddings: spherical k-means cells, and blocked cosine products within them.

Equal vectors are merged first, so copies cost nothing. Centroids are fitted on a bounded sample.
Every distinct vector has the cell of its nearest centroid as its home, and also visits every later
cell in which a link of it can live. A link spans an angle of at most ``acos(threshold)``, and whatever
lives in a cell lies on its side of the plane halfway to any other centroid, so only the cells whose
plane is farther from the vector than that are left out, and no link is lost. A cell is compared in
blocks, its visitors against its residents, so a crowded cell becomes many tasks of bounded size.

Vectors without clusters lie near all planes: then nearly all pairs are compared.

Vectors that are null, zero, or hold a null, NaN or infinite component link with nothing; nor do
vectors of different lengths link with each other, or rows without an id with anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.components import connected_components

THRESHOLD = 0.9
#: Centroids are fitted on so many distinct vectors at most.
SAMPLE_VECTORS = 20_000
CELL_SIZE = 1_000
MAX_CELLS = 4_096
BLOCK = 1_500
#: Allowed for rounding when a vector's distance from a border is judged.
ROUNDING = 1e-7


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    flat = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, size)
    return flat / np.sqrt((flat**2).sum(1))[:, None]


def spherical_kmeans(unit: np.ndarray, cells: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Centroids of unit length; one that loses all its vectors stays where it was."""
    rng = np.random.default_rng(seed)
    centroids = unit[rng.choice(len(unit), min(cells, len(unit)), replace=False)]
    for _ in range(rounds):
        home = np.argmax(unit @ centroids.T, 1)
        total = np.zeros_like(centroids)
        np.add.at(total, home, unit)
        length = np.sqrt((total**2).sum(1))
        centroids = np.where((length > 1e-9)[:, None], total / np.maximum(length, 1e-9)[:, None], centroids)
    return centroids


def _links(table: pa.Table, threshold: float) -> pa.Table:
    """Links of a block of visitors with a block of residents, and what they connect.

    Visitors from another cell meet the residents only here, so these links count for both sides.
    """
    home = np.asarray(table["resident"].combine_chunks().to_numpy(zero_copy_only=False))
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks()
    unit = _matrix(vectors, len(vectors[0]))
    copies = table["copies"].to_numpy()
    foreign = np.asarray(table["foreign"].combine_chunks().to_numpy(zero_copy_only=False))[~home]
    a, b = ids[~home], ids[home]
    near = unit[~home] @ unit[home].T >= threshold
    near[~foreign] &= a[~foreign][:, None] != b[None, :]
    left, right = a.copy(), b.copy()
    top = np.iinfo(np.int64).max
    rows, columns = near.any(1), near.any(0)
    inner = near[np.ix_(rows, columns)]
    links = np.concatenate((inner @ copies[home][columns], (copies[~home] * foreign)[rows] @ inner))
    while inner.size:
        la = np.minimum(left[rows], np.where(inner, right[columns], top).min(1))
        lb = np.minimum(right[columns], np.where(inner, la[:, None], top).min(0))
        still = (la == left[rows]).all() and (lb == right[columns]).all()
        left[rows], right[columns] = la, lb
        if still:
            break
    return pa.table({"id": np.concatenate((a[rows], b[columns])), "links": links, "other": np.concatenate((left[rows], right[columns]))})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``, from ``vec_id`` and ``embedding``."""
    spark = vectors.sparkSession
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    sound = F.col("vec_id").isNotNull() & (square > 0) & (square < float("inf"))
    keyed = vectors.select("vec_id", F.when(sound, F.xxhash64("embedding")).alias("k1"), F.when(sound, F.hash("embedding")).alias("k2"), "embedding")
    unique = (
        keyed.where("k1 is not null")
        .groupBy("k1", "k2")
        .agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector"))
    )
    sizes = unique.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count")).first()
    if sizes is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size, count = sizes
    sample = unique.where(F.size("vector") == size).orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).select("vector").toArrow()
    cells = min(MAX_CELLS, -(-count // CELL_SIZE))
    centroids = spark.sparkContext.broadcast(spherical_kmeans(_matrix(sample["vector"].combine_chunks(), size), cells))

    reach = np.sqrt(max(1 - threshold**2, 0)) if threshold > 0 else 1.0  # the sine of a link's widest angle

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = np.sqrt(np.maximum(2 - 2 * centroids.value @ centroids.value.T, 0))
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            homes, visits = -lengths.astype(np.int64), [[-int(n)] for n in lengths]  # other lengths have a cell each
            usual = np.flatnonzero(lengths == size)
            if len(usual):
                cosine = _matrix(batch.column("vector").take(pa.array(usual)), size) @ centroids.value.T
                homes[usual] = np.argmax(cosine, 1)
                for i, row in zip(usual.tolist(), cosine, strict=True):
                    h = homes[i]
                    visits[i] = (h + np.flatnonzero(row[h] - row[h:] <= reach * apart[h, h:] + ROUNDING)).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(homes), pa.array(visits, pa.list_(pa.int64()))], names=["id", "copies", "vector", "home", "visits"])

    element = vectors.schema["embedding"].dataType.simpleString()
    placed = unique.select("id", "copies", "vector").mapInArrow(assign, f"id long, copies long, vector {element}, home long, visits array<long>")
    # One count for each cell: as many blocks of residents and of visitors as keep a block within bounds.
    visitors = placed.select(F.explode("visits").alias("cell"), F.lit(0).alias("resident"))
    filled = visitors.union(placed.select("home", F.lit(1))).groupBy("cell").agg(F.sum("resident").alias("residents"), F.count("*").alias("rows"))
    blocks = {r.cell: (-(-r.residents // BLOCK) or 1, -(-(r.rows - r.residents) // BLOCK)) for r in filled.collect()}
    grid = spark.createDataFrame([(c, int(h), int(v)) for c, (h, v) in blocks.items()], "cell long, home_blocks int, visit_blocks int")
    spread = F.xxhash64("id")
    sides = placed.select("id", "copies", "vector", F.col("home").alias("cell"), F.lit(True).alias("resident"), F.lit(False).alias("foreign")).union(
        placed.select("id", "copies", "vector", "home", F.explode("visits").alias("cell")).select("id", "copies", "vector", "cell", F.lit(False), F.col("cell") != F.col("home"))
    )
    dealt = (
        sides.join(F.broadcast(grid), "cell")  # at most MAX_CELLS rows and one for each vector length
        .withColumn("own", F.pmod(spread, F.when(F.col("resident"), F.col("home_blocks")).otherwise(F.col("visit_blocks"))).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(F.col("resident"), F.col("visit_blocks")).otherwise(F.col("home_blocks")) - 1)))
        .select("cell", F.when(F.col("resident"), F.col("own")).otherwise(F.col("other")).alias("h"), F.when(F.col("resident"), F.col("other")).otherwise(F.col("own")).alias("v"), "id", "copies", "vector", "resident", "foreign")
    )
    linked = dealt.groupBy("cell", "h", "v").applyInArrow(lambda t: _links(t, threshold), "id long, links long, other long").persist()
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(linked.select("id", "other"))
    found = unique.select("k1", "k2", "id", "copies").join(counts, "id", "left").join(groups, "id", "left")
    kind = vectors.schema["vec_id"].dataType
    component = F.coalesce(F.col("component_id"), F.col("id"), F.col("vec_id")).cast(kind)
    return keyed.drop("embedding").join(found, ["k1", "k2"], "left").select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
