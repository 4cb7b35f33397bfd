"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.tables import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = edges.select("a", "b").union(edges.select("b", "a"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component_id`` (the component's smallest id) of every node that isn't its smallest.

    ``edges`` has two integer columns; loops, repeated edges and nulls are ignored. Alternating
    stars shorten every path, so a few rounds do, and a hub is only ever reduced to its minimum.
    Each round is stored in the shared folder, in as few files as its edges need, which cuts its lineage.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in edges.columns[:2])
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    now = saved(now, "components")
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        state = found
        now = saved(_small_star(_large_star(now).distinct()).distinct(), "components")
