"""Near duplicates, decontamination, language model and licences on small texts made up for the tests."""

import math
import random
from pathlib import Path

import numpy as np
import pytest

from ridewatch.llm import jaccard_join, language_model
from ridewatch.llm.decontamination import contamination_report, remove_benchmark_text
from ridewatch.llm.jaccard_join import keep_one_of_each, near_duplicate_texts
from ridewatch.llm.language_model import count_pairs, predict_pairs, score_texts
from ridewatch.llm.licenses import scan_licences
from ridewatch.llm.words import ascending, distinct
from ridewatch.session import shared_root
from pyspark.sql import functions as F


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def prose(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


def brute_force_groups(texts):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


@pytest.mark.parametrize("text_block, sketch_block", [(jaccard_join.TEXT_BLOCK, jaccard_join.SKETCH_BLOCK), (3, 7)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, text_block, sketch_block):
    monkeypatch.setattr(jaccard_join, "TEXT_BLOCK", text_block)  # small blocks split every region
    monkeypatch.setattr(jaccard_join, "SKETCH_BLOCK", sketch_block)
    rng = random.Random(5)
    texts = [None, "", "  \n", "one two", "ONE  two", "one two three"]
    for _ in range(6):
        base = prose(rng, rng.randrange(60, 200))
        texts += [" ".join(edited(rng, base, rng.randrange(0, 6))) for _ in range(12)]
    passage = prose(rng, 60)
    texts += [" ".join(passage + prose(rng, rng.randrange(5, 60))) for _ in range(30)]
    found = near_duplicate_texts(documents(spark, texts)).collect()
    assert sorted(map(tuple, found)) == brute_force_groups(texts)


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(7)
    pool = rng.integers(0, 1 << 63, 3000, np.uint64)
    for _ in range(200):
        one, other = (np.unique(rng.choice(pool, rng.integers(1, 3000))) for _ in range(2))
        x, y = jaccard_join.parity_sketch(one), jaccard_join.parity_sketch(other)
        differing = len(np.setxor1d(one, other))
        for words in {min(len(x), len(y)), jaccard_join.SKETCH_WORDS}:
            assert np.bitwise_count(jaccard_join.fold(x, words) ^ jaccard_join.fold(y, words)).sum() <= differing


def test_rows_that_repeat_an_id_are_joined_by_their_own_text(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(7, "other words"), (7, text), (7, text), (9, text + " more")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_texts(docs).collect())) == [(7, 1, 7), (7, 56, 7), (7, 56, 7), (9, 57, 7)]


def test_one_of_each_group_stays_and_other_columns_survive(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(3, text, 1), (2, text, 2), (4, None, 3), (None, text, 4), (5, "", 5)], "doc_id long, text string, key int")
    assert sorted(r.key for r in keep_one_of_each(docs).collect()) == [2, 3, 4, 5]


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["x"]).where("false")
    items = spark.createDataFrame([("a", "b c")], "item_id string, text string")
    for result in (near_duplicate_texts(none), contamination_report(none, items), score_texts(none, F.lit(True)), scan_licences(none)):
        assert result.collect() == []


def test_benchmark_passages_are_found_and_cut(spark):
    item = " ".join(f"q{i}" for i in range(14))
    items = spark.createDataFrame([("long", item), ("short", "Tiny item"), ("none", None), ("long", item)], "item_id string, text string")
    around = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [f"{around} {item.upper().replace(' ', ', ')}. {around}", around, None, "a tiny, ITEM here", item, " ".join(item.split()[:9])])
    report = {r.doc_id: r for r in contamination_report(docs, items).collect()}
    assert [(report[i].n_words, report[i].n_hit, report[i].n_items) for i in range(6)] == [(134, 14, 1), (60, 0, 0), (0, 0, 0), (4, 2, 1), (14, 14, 1), (9, 0, 0)]
    kept = {r.doc_id: r.text for r in remove_benchmark_text(docs, items).collect()}
    assert sorted(kept) == [0, 1, 2, 3, 5]
    assert "Q3" not in kept[0] and kept[0].startswith("w0") and kept[0].endswith("w59")
    assert kept[1] == around and kept[2] is None


def test_a_benchmark_of_several_broadcasts_cuts_the_same_text(spark):
    item = " ".join(f"q{i}" for i in range(19))
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    around = " ".join(f"w{i}" for i in range(30))
    docs = documents(spark, [f"{around} {item} {around}", f"{item} w1 w2 w3 w4 w5", around])
    for max_bytes in (1 << 20, 300):
        kept = {r.doc_id: r.text for r in remove_benchmark_text(docs, items, max_bytes=max_bytes).collect()}
        assert kept == {0: f"{around} \n {around}", 2: around}


def test_predictions_after_a_word_sum_to_one(spark):
    texts = ["a b a b a c", "b a c", "a a a a a b", "c"]
    every = [f"{x} {y}" for x in "abc" for y in ["a", "b", "c", "unknown"]] + ["a", "b", "c"]
    docs = spark.createDataFrame([(t, True) for t in texts] + [(t, False) for t in every], "text string, train boolean")
    predicted, total = predict_pairs(count_pairs(docs))
    after = predicted.where("before != 2").groupBy("before").agg(F.sum(F.pow(F.lit(10.0), "logp")).alias("p"), F.count("*").alias("n")).collect()
    assert total == 20
    full = [r.p for r in after if r.n == 5]  # three words, the end and one unknown word
    assert len(full) == 3
    assert all(math.isclose(p, 1, abs_tol=1e-9) for p in full)


def test_model_beats_word_counts_on_held_out_text(spark):
    rng = random.Random(3)
    follow = {i: [rng.randrange(50) for _ in range(3)] for i in range(50)}

    def text():
        at, out = 0, []
        for _ in range(80):
            at = rng.choice(follow[at])
            out.append(f"w{at}")
        return " ".join(out)

    docs = documents(spark, [text() for _ in range(60)] + [None, ""])
    docs = docs.union(docs.where("doc_id = 3"))
    rows = score_texts(docs, F.col("doc_id") % 4 != 0).collect()
    held_out = [r for r in rows if r.doc_id % 4 == 0]
    assert len(rows) == 63 and {r.n_tokens for r in rows} == {1, 81}
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)


def test_scores_do_not_depend_on_blocks_and_buckets(spark, monkeypatch):
    rng = random.Random(11)
    docs = documents(spark, [" ".join(prose(rng, rng.randrange(0, 90), 60)) for _ in range(80)] + [None])

    def scores(parts):
        return {r.doc_id: r for r in score_texts(docs.repartition(parts), F.col("doc_id") % 5 != 0).collect()}

    one = scores(1)
    monkeypatch.setattr(language_model, "BUCKET_WORDS", 300)
    many = scores(6)
    assert sorted(one) == sorted(many) == list(range(81))
    for i, row in one.items():
        assert row[:4] == many[i][:4]
        assert row[4:] == pytest.approx(many[i][4:], abs=1e-9)


def test_pairs_are_kept_in_one_row_for_each_bucket(spark):
    rng = random.Random(2)
    docs = documents(spark, [" ".join(prose(rng, 80, 30)) for _ in range(40)]).withColumn("train", F.lit(True))
    assert count_pairs(docs).counted.count() == 2  # pairs, and single words


def test_draws_are_seeded_by_hashes_of_words(spark):
    rows = spark.range(5).select((F.col("id") * -(10**17)).alias("a"), (F.col("id") * 10**18).alias("b"))
    rows = rows.select("a", "b", F.xxhash64("a", "b", F.lit(3)).alias("seed")).collect()
    a, b, seed = (np.array([r[i] for r in rows], np.int64).view(np.uint64) for i in range(3))
    assert (language_model.noise(a, b, sweep=3) == seed).all()


@pytest.mark.parametrize("values", [[], [0, 0], [5, 1, 5, 2**40, 1], [2**63 + 3, 2**63 + 1, 2**63 + 3, 2**63 + 2, 7]])
def test_numbers_are_sorted_and_packed_exactly(values):
    values = np.array(values, np.uint64)
    one, which = distinct(values)
    assert (ascending(values) == np.argsort(values, kind="stable")).all()
    assert (values[one] == np.unique(values)).all() and (values[one][which] == values).all()
    assert (language_model.unpack(language_model.pack(values), np.uint64) == values).all()


def test_scoring_keeps_only_the_tables_that_its_result_reads(spark):
    folder = Path(shared_root(spark).removeprefix("file:")) / "language-model"
    before = set(folder.glob("*"))
    scored = score_texts(documents(spark, ["a b a b c", "b a b", None]), F.lit(True))
    left = {f.parent for run in set(folder.glob("*")) - before for f in run.rglob("*.parquet") if f.is_file()}
    assert len(left) == 2  # the texts in blocks, and what was looked up for them
    assert len(scored.collect()) == 3


def test_licence_phrases_and_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    docs = documents(spark, [f"x {notice} y", "the MIT\nlicense and mit license", None, "apache and license", "MIT licenses"])
    found = {r.doc_id: r for r in scan_licences(docs).collect()}
    assert (found[0].places, found[0].base_labels) == ([4], ["apache"]) and "apache-2.0" in found[0].notices
    assert (found[1].places, found[1].base_labels) == ([1, 4], ["mit"])
    assert [found[i].places for i in (2, 3, 4)] == [[], [], []]
