"""Packing, sharding, revisits, embeddings and classifiers on small rows made up for the tests."""

import datetime as dt
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridewatch.llm import embedding_dedup
from ridewatch.llm.embedding_dedup import near_duplicate_vectors
from ridewatch.llm.language_id import identify_language, language_dictionaries
from ridewatch.llm.packing import Capacity, best_fit, pack_documents
from ridewatch.llm.quality import score_quality, train_quality_model
from ridewatch.llm.revisits import canonical_url, resolve_revisits
from ridewatch.llm.sharding import assign_shards
from tests.conftest import data_dir

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder")


@pytest.mark.parametrize("choose", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(choose):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    limits = Capacity(tokens=100, documents=4, attention=6000.0 + 4000, weights=(1.0, 0.5, 0.5), choose=choose)
    sequence, offset = best_fit(lengths, limits)
    for s in set(sequence.tolist()):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert len(own) <= 4 and lengths[own].sum() <= 100 and (lengths[own] ** 2).sum() <= 10_000
        assert offset[own].tolist() == [0, *np.cumsum(lengths[own])[:-1].tolist()]


@needs_tokenizer
def test_packed_pieces_give_back_every_document(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a few words", None, "", "long text of words " * 1500, "<|endoftext|> naïve 数字 123", " \n\t  x"]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), with_ids=True).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [x for r in own for x in r.ids]
        tokenizer.encode_special_tokens = True
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 2048 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)


def test_shards_keep_their_limit_and_lose_no_row(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key"), "id", (F.col("id") % 50).alias("size"))
    found = assign_shards(rows, "key", F.col("size"), 2000).collect()
    shards = {}
    for r in found:
        shards.setdefault(r.shard, []).append(r)
    assert len(found) == 3000 and max(sum(r.size for r in s) for s in shards.values()) <= 2000
    assert all(s[0].shard_bytes == sum(r.size for r in s) and s[0].shard_rows == len(s) for s in shards.values())
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)
    assert assign_shards(rows.where("false"), "key", F.col("size"), 2000).collect() == []


def test_revisits_take_the_latest_earlier_response(spark):
    def at(hour):
        return dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)

    rows = [
        (1, "http://A.example/x#top", at(0), "response", {"ETag": "one", "Content-Type": "t"}, "first"),
        (2, "http://a.example:80/x", at(5), "response", {"ETag": "two", "Content-Type": "t"}, "second"),
        (3, "http://a.example/x", at(3), "revisit", {"etag": "one", "Date": "d", "content-type": "no"}, None),
        (4, "http://a.example/x", at(9), "revisit", {"etag": "one"}, None),
        (5, "http://a.example/x", at(9), "revisit", None, None),
        (6, "http://a.example/y", at(9), "revisit", {}, None),
        (7, None, None, "revisit", {}, None),
        (8, "http://a.example/x", at(0), "revisit", {}, None),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, body string")
    found = {r.record_id: r for r in resolve_revisits(captures).collect()}
    assert {i: (r.outcome, r.response_id, r.body) for i, r in found.items()} == {
        3: ("resolved", 1, "first"), 4: ("changed", 2, None), 5: ("resolved", 2, "second"),
        6: ("missing", None, None), 7: ("missing", None, None), 8: ("missing", None, None),
    }
    assert found[3].headers == {"etag": "one", "content-type": "t", "date": "d"}


def test_canonical_urls(spark):
    urls = ["HTTPS://X.org:443?b=1&a=2", "http://x.org/A?", "x"]
    found = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()
    assert [r[0] for r in found] == ["https://x.org/?a=2&b=1", "http://x.org/A", "x"]


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(20, 16))
    vectors = [(base[i % 20] + rng.normal(size=16) * rng.choice([0, 0.1, 0.3])).tolist() for i in range(200)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    rows = list(enumerate(vectors + odd))
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    group = np.arange(200)
    for _ in range(200):
        group = np.where(near, group[None, :], 200).min(1)
    assert [found[i].n_links for i in range(205)] == [*(near.sum(1) - 1).tolist(), *[0] * 5]
    assert [found[i].component_id for i in range(205)] == [*group.tolist(), *range(200, 205)]


@pytest.mark.parametrize("threshold", [0.9, 0.5])
def test_embedding_links_cross_the_borders_of_small_cells(spark, monkeypatch, threshold):
    monkeypatch.setattr(embedding_dedup, "CELL_SIZE", 10)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 30)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 6))
    vectors[290:] = vectors[:10]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= threshold
    group = np.arange(300)
    for _ in range(300):
        group = np.where(near, group[None, :], 300).min(1)
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_duplicate_vectors(rows, threshold).collect()}
    assert [found[i].n_links for i in range(300)] == (near.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(300)] == group.tolist()


def sentences(rng, words, n):
    return [" ".join(rng.choices(words, k=30)) for _ in range(n)]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    words = {"en": "the of and house with water their which would people".split(), "de": "der und nicht haus mit wasser ihre welche würde leute".split()}
    taught = [(t, lang) for lang, w in words.items() for t in sentences(rng, w, 20)] + [(None, "en"), ("text", None)]
    model = language_dictionaries(spark.createDataFrame(taught, "text string, lang string"))
    asked = [(t, lang) for lang, w in words.items() for t in sentences(rng, w, 20)] + [(None, "und"), ("12 !", "und"), ("", "und")]
    rows = identify_language(spark.createDataFrame(asked, "text string, expected string"), model).collect()
    assert all(r.lang_pred == r.expected and 0 <= r.lang_score <= 1 for r in rows)
    assert {r.lang_pred for r in identify_language(spark.createDataFrame(asked, "text string, expected string"), {}).collect()} == {"und"}


def test_dictionaries_learn_from_all_texts_and_all_of_a_text(spark):
    texts = spark.createDataFrame([(f"text{w}",) for w in "abcde"], "text string").orderBy(F.xxhash64("text"))
    first, *others = [r.text for r in texts.collect()]
    copies = spark.createDataFrame([(t, "en") for t in [first] * 20 + others], "text string, lang string")
    assert sorted(language_dictionaries(copies, sample_docs=5)["en"].decode().split()) == sorted([first, *others])
    header = "header " * 20
    long = spark.createDataFrame([(header + f"body{w} " * 200, "en") for w in "abcdefgh"], "text string, lang string")
    found = language_dictionaries(long, sample_bytes=100)["en"].decode()
    assert found.count("body") > found.count("header")


def test_quality_of_held_out_texts(spark):
    rng = random.Random(1)
    good, bad = "careful prose about rivers and towns".split(), "click buy now free $$$ winner".split()
    texts = [t for pair in zip(sentences(rng, good, 100), sentences(rng, bad, 100), strict=True) for t in pair]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)], "doc_id long, quality int")
    rows = score_quality(docs, train_quality_model(docs, labels)).collect()
    assert all((r.quality_score >= 0.5) == (r.doc_id % 2 == 0) for r in rows if 100 <= r.doc_id < 900)
    assert all(0 <= r.quality_score <= 1 for r in rows)
    assert {r.quality_score for r in score_quality(docs, train_quality_model(docs, labels.where("false"))).collect()} == {0.5}


def test_quality_is_learned_from_whole_texts(spark):
    rng = random.Random(2)
    plain, good, bad = "some words that any page holds".split(), "careful prose about rivers and towns".split(), "click buy now free $$$ winner".split()
    texts = [" ".join(rng.choices(plain, k=6000) + rng.choices(bad if i % 2 else good, k=300)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, quality int")
    rows = score_quality(docs, train_quality_model(docs, labels)).where("doc_id >= 40").collect()
    assert all((r.quality_score >= 0.5) == (r.doc_id % 2 == 0) for r in rows)


@needs_tokenizer
def test_pipeline_stages_keep_the_columns_of_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        assert 0.5 * before < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before
