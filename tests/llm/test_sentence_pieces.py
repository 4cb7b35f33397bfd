"""SentencePiece ids against those of the library, on texts made up for the tests."""

import os
import random

import numpy as np
import pytest

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder")

PARTS = [" ", "  ", "\n", "\t", "\r", "the", "ing", "tion", "a", "é", "數", "字", "😀", "▁", "½", "ﬁ", "<s>", "\0", "-----", "aaaa", ".", "0", "́", "�", "　"]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_texts_of_all_kinds_round_trip(spark, library):
    from ridewatch.llm.sentence_pieces import decode_texts, encode_texts

    rng = random.Random(2)
    texts = [None, "", " ", "a" * 20_000, " " * 999, "ab " * 50_000, *("".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(1500))]
    rows = spark.createDataFrame([(i, t, "old", "old") for i, t in enumerate(texts)], "id long, text string, piece_ids string, decoded string")
    found = decode_texts(encode_texts(rows)).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = np.frombuffer(r.piece_ids, "<u4").tolist()
        assert ids == library.encode(r.text or "", add_bos=True, add_eos=True)
        assert r.decoded == library.decode(ids)
    assert encode_texts(rows.where("false")).collect() == []


def test_any_ids_decode_as_in_the_library(library):
    from ridewatch.llm.sentence_pieces import vocabulary

    rng, size = random.Random(4), library.vocab_size()
    for _ in range(5000):
        ids = [rng.choice([rng.randrange(size), rng.randrange(260)]) for _ in range(rng.randrange(7))]
        assert vocabulary().decode(ids) == library.decode(ids)
