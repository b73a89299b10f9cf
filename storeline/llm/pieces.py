"""SentencePiece encoding and decoding for vocabularies of merges.

A text begins as single characters.  An agenda holds the adjacent pairs that
form a piece of the vocabulary; the pair of the best score, the leftmost of
equals, is joined first, and its new neighbours enter the agenda.  Where no piece
reaches from one word or run of signs into the next, these can be encoded on their
own, so each worker encodes a word once and remembers its ids.  The words that are new
in an Arrow batch are checked against the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from storeline.llm.common import documents, map_texts

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how vocabularies write a space
# Words that a worker remembers, and their greatest length; about 100 MB.
CACHED_WORDS, CACHED_LENGTH = 500_000, 50
TEXTS_AT_ONCE = 1000

# Words, and runs of digits and signs (of ASCII, Latin-1 and general punctuation),
# each with the spaces before it.
_SIGNS = r"\x00-@\[-`{-\xBF\u2000-\u206F"
_WORDS = re.compile(f"{SPACE}*(?:[^{SPACE}{_SIGNS}]+|[{_SIGNS}]+)|{SPACE}+")


def model_bytes(path: str | None = None) -> bytes:
    """Content of a model file; by default the one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class MergeVocabulary:
    """Scores and ids of the pieces, and how a text is written before it is split."""

    def __init__(self, content: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        kind, rules = model.trainer_spec, model.normalizer_spec
        Piece = sentencepiece_model_pb2.ModelProto.SentencePiece
        if (kind.model_type != kind.BPE or kind.treat_whitespace_as_suffix or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.escape_whitespaces
                or any(p.type in (Piece.USER_DEFINED, Piece.UNUSED) for p in model.pieces)):
            raise ValueError("only vocabularies of merges over unchanged texts, without pieces of the user's own")
        normal = [(i, p) for i, p in enumerate(model.pieces) if p.type == Piece.NORMAL]
        self.ids = {p.piece: i for i, p in normal}
        self.scores = {p.piece: p.score for _, p in normal}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == Piece.BYTE}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == Piece.UNKNOWN)
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.by_word = all(_WORDS.fullmatch(piece) for piece in self.ids)

    def pieces(self, text: str) -> list[str]:
        """``text``, with spaces written as in the vocabulary, joined into pieces."""
        symbols, n, scores = list(text), len(text), self.scores
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pairs = map(add, symbols, symbols[1:])
        agenda = [(-scores[pair], left, left + 1, pair) for left, pair in enumerate(pairs) if pair in scores]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if after[left] != right or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been joined to another
            symbols[left], symbols[right] = pair, ""
            following = after[left] = after[right]
            after[right] = -1
            if following < n:
                before[following] = left
                if (longer := pair + symbols[following]) in scores:
                    heappush(agenda, (-scores[longer], left, following, longer))
            if (previous := before[left]) >= 0 and (longer := symbols[previous] + pair) in scores:
                heappush(agenda, (-scores[longer], previous, left, longer))
        return [symbol for symbol in symbols if symbol]

    def encode(self, text: str) -> list[int]:
        ids = []
        for piece in self.pieces(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids.extend(self.bytes[byte] for byte in piece.encode())
            elif not ids or ids[-1] != self.unknown:  # unknown neighbours are one piece
                ids.append(self.unknown)
        return ids


class _WordIds(dict):
    """Ids of words as bytes, found when first asked for; ``unchecked`` lists what was found since the last check."""

    def __init__(self, vocabulary: MergeVocabulary):
        super().__init__()
        self.vocabulary, self.unchecked = vocabulary, []

    def __missing__(self, word: str) -> bytes:
        ids = self.vocabulary.encode(word)
        self.unchecked.append((word, ids))
        found = array("i", ids).tobytes()
        if len(word) <= CACHED_LENGTH:
            self[word] = found
        return found


class PieceEncoder:
    def __init__(self, content: bytes):
        self.vocabulary = MergeVocabulary(content)
        self.library = SentencePieceProcessor(model_proto=content)
        self.words = _WordIds(self.vocabulary)
        self.line_feed = self.library.encode("\n")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as signed 32-bit integers."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        encoded = [b"".join(map(self.words.__getitem__, self._split(text))) if text else b"" for text in texts]
        self._check()
        return encoded

    def _split(self, text: str) -> list[str]:
        text = self.vocabulary.prefix + text.replace(" ", SPACE)
        return _WORDS.findall(text) if self.vocabulary.by_word else [text]

    def _check(self) -> None:
        """Compare the new words with the library, behind a line feed that keeps its prefix apart."""
        new, self.words.unchecked = self.words.unchecked, []
        expected = self.library.encode([f"\n{word}" for word, _ in new], num_threads=1) if new else []
        for (word, ids), other in zip(new, expected):
            if self.line_feed + ids != other:
                raise ValueError(f"the sentencepiece library encodes {word[:100]!r} as {other[:50]}, not {ids[:50]}")


@lru_cache(maxsize=1)
def encoder(content: bytes) -> PieceEncoder:
    """One encoder for each worker process, kept from task to task."""
    return PieceEncoder(content)


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces = encoder(model)
    for batch in _small(batches):
        encoded = pieces.encode([text or "" for text in batch.column("text").to_pylist()])
        ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("row"), ids], names=["row", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    library = encoder(model).library
    for batch in _small(batches):
        ids = batch.column("ids")
        ends = ids.offsets.to_numpy()
        values = ids.values.to_numpy()
        texts = [library.decode(values[start:end].tolist()) for start, end in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["row", "ids", "decoded"])


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def encoded(docs: DataFrame, model: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Each document's columns (or those in ``keep``) as ``row``, and the ``ids`` of its whole text.

    No begin or end ids are added.  Null and empty texts have no ids; an empty
    table gives an empty one, and repeated rows stay.  ``model`` is a path.
    """
    return map_texts(docs, partial(_encode, model=model_bytes(model)), "ids array<int>", keep)


def decoded(encoded_docs: DataFrame, model: str | None = None) -> DataFrame:
    """What :func:`encoded` returns, with the text that its ids stand for as ``decoded``."""
    schema = f"row {encoded_docs.schema['row'].dataType.simpleString()}, ids array<int>, decoded string"
    return encoded_docs.mapInArrow(partial(_decode, model=model_bytes(model)), schema)


def piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode its ids, and describe both by their digests."""
    read = decoded(encoded(documents(spark, data_dir), keep=["doc_id"]))
    return read.select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
