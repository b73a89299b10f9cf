from __future__ import annotations

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from storeline.llm import pieces
from storeline.llm.pieces import MergeVocabulary, decoded, encoded, model_bytes, piece_report


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=model_bytes())


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    parts = [" ", "  ", "▁", "\n", "\t", "\r\n", "the", "Hello", "ing", "ß", "漢字", "🙂", "\x00", "<s>", "</s>", "<0x41>",
             "​", " ", "a", "aa", "1234", "...", "½"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(800)]
    return [None, "", " ", "   ", "▁", "x" * 40_000, "word " * 30_000, "ab" * 20_000, *texts]


def test_ids_and_texts_equal_the_library(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids int, row string")
    got = decoded(encoded(docs.repartition(3))).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.row.doc_id] or ""
        assert row.row.ids == 1
        assert row.ids == library.encode(text)
        assert row.decoded == library.decode(row.ids)


def test_whole_text_in_one_agenda_gives_the_same_ids(library):
    vocabulary = MergeVocabulary(model_bytes())
    for text in odd_texts()[2:300]:
        assert vocabulary.encode(vocabulary.prefix + text.replace(" ", pieces.SPACE)) == library.encode(text)


def test_a_wrong_id_is_noticed():
    encoder = pieces.PieceEncoder(model_bytes())
    del encoder.vocabulary.scores["▁the"]
    with pytest.raises(ValueError, match="library encodes"):
        encoder.encode(["in the end"])


def test_digests(spark, library, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = piece_report(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_empty_table(spark):
    assert decoded(encoded(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
