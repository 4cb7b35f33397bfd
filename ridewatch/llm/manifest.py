"""A Merkle manifest of a table, and proofs that single records belong to it.

Every record is a leaf: the hash of its fields. The leaves of a group stand in order, and each run of
three neighbours is hashed into one node, level by level, until one is left. The groups' last nodes
are joined into the table's root in the same way.

Only every fourth level is stored. To extract proofs, the levels between are computed again for each
aligned subtree of at most 81 stored nodes, give their siblings, and are dropped. So a task holds one
subtree at a time, whatever the size of a group.

Nulls are hashed as such: a null field differs from an empty one. A null group is a group of its own and
comes first. Rows that tie in ``order`` stand in the order of their hashes, and repeated rows are leaves each.
An empty table has no leaves, so no rows. Columns are named by the caller; only those named are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.tables import numbered, saved

#: Neighbours hashed into one node, levels from one stored level to the next, and the nodes below a stored one.
FAN, LEVELS = 3, 4
SUBTREE = FAN**LEVELS


def record_digest(*fields: Column) -> Column:
    """The hash of a record: of each field's bytes after their number and a colon, or of a hyphen for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _next_level(nodes: Column) -> Column:
    """One node for each run of a non-empty list."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(_joined(F.slice(nodes, i * FAN + 1, FAN)), 256))


def _subtrees(nodes: DataFrame, carry: list[str]) -> DataFrame:
    """The aligned subtrees of a stored level: ``tree, place, total, nodes`` and ``levels``, each level from ``nodes`` up.

    A tree that ends in its only subtree ends where one node is left, and others after four levels.
    """
    height = F.lit(LEVELS)
    for h in reversed(range(LEVELS)):
        height = F.when(F.col("total") <= FAN**h, h).otherwise(height)
    found = nodes.groupBy("tree", F.floor(F.col("place") / SUBTREE).alias("block")).agg(
        F.first("total").alias("total"), F.array_sort(F.collect_list(F.struct("place", "digest", *carry))).alias("nodes")
    )
    up = F.slice(F.array(*(F.lit(h) for h in range(LEVELS))), F.lit(1), height)
    levels = F.aggregate(up, F.array(F.col("nodes.digest")), lambda found, _: F.concat(found, F.array(_next_level(F.element_at(found, -1)))))
    return found.select("tree", F.col("block").alias("place"), "total", "nodes", levels.alias("levels"))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves (``tree, place, total, digest``) and every fourth level above them; the last one has each tree's last node."""
    levels = [leaves]
    while True:
        top = F.element_at(F.element_at("levels", -1), 1)
        above = _subtrees(levels[-1], []).select("tree", "place", F.ceil(F.col("total") / SUBTREE).cast("long").alias("total"), top.alias("digest"))
        levels.append(saved(above, "manifest"))
        if (levels[-1].agg(F.max("total")).first()[0] or 0) <= 1:
            return levels


def _siblings(levels: Column, place: Column) -> Column:
    """For each level of a subtree but the last: the run's nodes to the left and right of those above ``place``."""

    def beside(nodes: Column, level: Column) -> Column:
        at = F.floor(F.pmod(place, F.lit(SUBTREE)) / F.element_at(F.array(*(F.lit(FAN**h) for h in range(LEVELS))), level + 1)).cast("int")
        run = F.slice(nodes, at - at % FAN + 1, FAN)
        return F.struct(_joined(F.slice(run, F.lit(1), at % FAN)).alias("left"), _joined(F.slice(run, at % FAN + 2, FAN)).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def extract_paths(levels: list[DataFrame], top: DataFrame, carry: list[str]) -> DataFrame:
    """Each leaf's ``digest``, ``carry`` columns and ``path`` of siblings up to its tree's last node, continued by that tree's ``path`` in ``top``.

    Further columns of ``top``, which has one row for each ``tree``, are handed down.
    """
    shared = [c for c in top.columns if c not in ("tree", "path")]
    known = top.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(levels[:-1]):
        own = carry if nodes is levels[0] else []
        subtrees = _subtrees(nodes, own).join(known, ["tree", "place"])
        proofs = F.transform("nodes", lambda n: F.struct(n.alias("node"), F.concat(_siblings(F.col("levels"), n["place"]), F.col("path")).alias("path")))
        known = subtrees.select("tree", *shared, F.explode(proofs).alias("proof")).select("tree", "proof.node.*", "proof.path", *shared)
    return known


def prove_records(records: DataFrame, group: str, order: str, digest: Column, **carry: Column) -> DataFrame:
    """For every record: ``order`` and ``carry`` columns, ``leaf``, its group's ``subroot``, the table's ``root`` and the ``path`` between.

    ``path`` lists the siblings on each level, as text to the left and to the right. Groups stand in the
    order of their UTF-8 bytes.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null first, then by bytes
    leaves = records.select(tree.alias("tree"), F.col(order).alias("key"), digest.alias("digest"), *(c.alias(name) for name, c in carry.items()))
    levels = stored_levels(saved(numbered(leaves, "tree", ["key", "digest"], "manifest"), "manifest"))

    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    upper = stored_levels(saved(numbered(groups, "tree", ["member"], "manifest"), "manifest"))
    root = upper[-1].select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.col("digest").alias("root"))
    subroots = extract_paths(upper, root, ["member"]).select(F.col("member").alias("tree"), F.col("digest").alias("subroot"), "path", "root")

    proofs = extract_paths(levels, subroots, ["key", *carry])
    return proofs.select(F.col("key").alias(order), *carry, F.col("digest").alias("leaf"), "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """The hash of all siblings of a path, level by level and from left to right."""
    return F.sha2(_joined(F.transform(path, lambda s: F.concat(s["left"], s["right"]))), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of a path: the table's root only for the record that it was made for."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
