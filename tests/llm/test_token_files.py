from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from storeline.llm import token_encoder
from storeline.llm.token_encoder import TOKENIZER_FILE, TextEncoder, tokenizer_json
from storeline.llm.token_files import TokenFileReader, TokenFileWriter, read_tokens, token_digest, write_tokens

ODD_TEXTS = ["", " ", "a", " a", "a ", "a  b", "a \n b\n\n c", "it's 's  's", "x  y  z", "tab\t word\t\tx ",
             "\x1c a \x1c b", "ünïcode  ß 漢字 🙂 🙂", "1 22  333", "... ,,, ", "<|endoftext|> a <|endoftext|>", "\r\n \r\n x"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_words_give_the_ids_of_the_whole_text(plain, spark, sf0001, monkeypatch):
    encoder = TextEncoder(tokenizer_json())
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    texts += [*ODD_TEXTS, " ".join(ODD_TEXTS), " ".join(f"a{chr(c)} {chr(c)}b {chr(c)}" for c in range(0x3001) if not 0xD800 <= c < 0xE000)]
    for together in (1, 1000, 1 << 24):
        monkeypatch.setattr(token_encoder, "TOGETHER", together)
        for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain(text)
    assert list(encoder.encode(pa.array([], pa.string()))) == []


def test_distinct_words_go_through_the_tokenizer_in_short_texts(plain, monkeypatch):
    encoder, lengths = TextEncoder(tokenizer_json()), []
    each = encoder._each
    monkeypatch.setattr(encoder, "_each", lambda texts: lengths.extend(map(len, texts)) or each(texts))
    many = " ".join(f"w{k}" for k in range(100_000))
    assert np.frombuffer(next(encoder.encode(pa.array([many]))), "<u4").tolist() == plain(many)
    assert max(lengths) < len(many) / 2
    for words in (1, 2, 3):
        monkeypatch.setattr(token_encoder, "WORDS_IN_TEXT", words)
        for text, ids in zip(ODD_TEXTS, encoder.encode(pa.array(ODD_TEXTS)), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain(text)


def test_reader_takes_single_documents_from_their_frames():
    docs = [(k, struct.pack("<I", k) * n) for k, n in enumerate([0, 1, 5, 100, 3, 0, 64, 1000, 2])] + [(None, b"abcd")]
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink, frame_bytes=256)
    for doc_id, ids in docs:
        writer.add(doc_id, ids)
    writer.close()
    data = sink.getvalue()
    for k in (7, 3, 0, 9, 5):
        assert TokenFileReader(pa.BufferReader(data)).ids(k) == docs[k][1]
    stream = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True)
    assert stream.read(10_000) == b"".join(ids for _, ids in docs)
    damaged = bytearray(data.to_pybytes())
    damaged[20] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        TokenFileReader(pa.BufferReader(bytes(damaged))).ids(3)


def test_corpus_round_trip(spark, plain):
    rows = [(97 * k % 211, text) for k, text in enumerate(ODD_TEXTS * 3)] + [(500, None), (500, None), (None, "last"), (-4, "w " * 400_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string").repartition(3)
    start = 0
    expected = []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        ids = np.array([*plain(text or ""), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_digest(docs).collect()), key=lambda r: r[1]) == expected


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_tokens(write_tokens(docs, scratch)).collect() == []
