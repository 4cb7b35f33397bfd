"""Merkle manifests against trees hashed node by node, on records made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ridewatch.llm.manifest import folded_root, proof_digest, prove_records, record_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The last node above a list, and for each of the list its siblings up to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            path += [n for k, n in enumerate(nodes[i - i % 3 : i - i % 3 + 3]) if k != i % 3]
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], paths


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("sizes", [[1], [2, 1], [81, 82, 27, 28, 1, 700], [3, 9, 10, 4, 243, 244, 1]])
def test_proofs_equal_those_of_a_whole_tree(spark, sizes):
    groups = [None, "", "b", "é", "a", "z,", "�"][: len(sizes)]
    records = [(1000 * g + i, group, None if i % 5 == 0 else f"text é {i}") for g, (group, n) in enumerate(zip(groups, sizes, strict=True)) for i in range(n)]
    expected, subroots = {}, []
    for group in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        own = [r for r in records if r[1] == group]
        leaves = [digest("".join(map(field, r))) for r in own]
        subroot, paths = climb(leaves)
        subroots.append(subroot)
        expected |= {r[0]: [leaf, subroot, path, len(subroots) - 1] for r, leaf, path in zip(own, leaves, paths, strict=True)}
    root, upper = climb(subroots)
    rows = spark.createDataFrame(records, "id long, place string, path string").repartition(5)
    leaf = record_digest(F.col("id"), F.col("place"), F.col("path"))
    received = F.when(F.col("id") % 2 == 0, leaf).otherwise(F.sha2("place", 256))
    found = prove_records(rows, "place", "id", leaf, received=received)
    found = found.select("*", proof_digest(F.col("path")).alias("proof"), folded_root(F.col("received"), F.col("path")).alias("folded")).collect()
    assert len(found) == len(records)
    for r in found:
        own, subroot, path, group = expected[r.id]
        assert (r.leaf, r.subroot, r.root, r.proof) == (own, subroot, root, digest("".join(path + upper[group])))
        assert (r.folded == root) == (r.id % 2 == 0)


def test_empty_table_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "id long, source string")
    leaf = record_digest(F.col("id"), F.col("source"))
    assert prove_records(rows.where("false"), "source", "id", leaf).collect() == []
    found = prove_records(rows, "source", "id", leaf).select(folded_root(F.col("leaf"), F.col("path")).alias("folded"), "root").collect()
    assert len(found) == 3 and all(r.folded == r.root for r in found)
