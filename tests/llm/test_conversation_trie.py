"""The conversation trie against plain counting of beginnings, on turns made up for the tests."""

import hashlib
import random
import re

import pytest

from ridewatch.llm import conversation_trie as module
from ridewatch.llm.conversation_trie import conversation_trie, fattest

TURNS = "conv_id long, turn long, role string, text string, depth int"


def by_counting(conversations):
    """Each beginning's row, computed from all beginnings of all conversations."""
    members, children = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
            if d:
                children.setdefault(turns[: d - 1], set()).add(turns[:d])

    def walk(node):
        below = [walk(c) for c in children.get(node, ())]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves, saved = sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), above, len(members[node]), len(below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    rows = []
    if members:
        walk(())
    return sorted(rows, key=str)


def check(spark, conversations, batches=4):
    rows = [(c, t, role, text, 7) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).repartition(batches)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted((tuple(r) for r in conversation_trie(turns, ids).collect()), key=str) == by_counting(conversations)


@pytest.mark.parametrize("piece, batch", [(4096, 300_000), (3, 10)])
def test_beginnings_are_those_found_by_counting(spark, monkeypatch, piece, batch):
    monkeypatch.setattr(module, "PIECE", piece)
    monkeypatch.setattr(module, "BATCH", batch)
    rng = random.Random(3)
    conversations = {c: tuple((rng.choice("ua"), rng.choice(["x", "y z"])) for _ in range(rng.choice([0, 1, 2, 5, 9]))) for c in range(120)}
    conversations |= {200 + c: (("u", "hello there"), ("a", "one  two\tthree")) for c in range(40)}  # copies
    conversations |= {300 + c: tuple(("u", "again") for _ in range(c)) for c in range(12)}  # each begins the next
    check(spark, conversations)


def test_odd_tables(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
    check(spark, {4: (), 9: ()})
    rows = [(1, None, None, None, 0), (1, 1, "u", "b", 0), (None, 0, "u", "lost", 0), (2, 0, "", "", 0), (2, 5, "u", "b", 0)]
    found = conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in found) == [(1, 0, 2), (1, 1, 2), (1, 2, 2)]


def test_fattest_number_of_a_range():
    for low in range(40):
        for high in range(low + 1, 41):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
