"""Toxicity scores from a recurrent network that reads words in overlapping windows.

The network sees two things of a word: how much more often toxic than clean
documents contain it, and the same for the character 4-grams inside it, which
also tells about words that were never seen.  It scores every window of a text;
the text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm import gated_network
from storeline.llm.common import documents, id_remainder, map_texts, stored
from storeline.llm.words import LETTERS_AND_DIGITS, text_bytes, word_places

WINDOW = 32
STRIDE = 16
# Labelled documents that the model is fitted on, about, of each label, and the longest of them.
SAMPLE_PER_LABEL = 4000
LONGEST_SAMPLE = 50_000
TRAINING_STEPS = 500
TOXIC = 0.7
# Words and 4-grams are hashed to tables of this many bits.
_BITS = 17
_WINDOWS_AT_ONCE = 8192
_SMOOTHING = 2.0


def _grams(values: np.ndarray) -> np.ndarray:
    """Hashed 4-gram that begins at each byte."""
    padded = np.concatenate([values, np.zeros(3, np.uint8)]).astype(np.uint32)
    packed = padded[:-3] | padded[1:-2] << np.uint32(8) | padded[2:-1] << np.uint32(16) | padded[3:] << np.uint32(24)
    return packed * np.uint32(2654435761) >> np.uint32(32 - _BITS)


@dataclass
class Tables:
    """Log-odds of toxic against clean documents for hashed words and 4-grams."""
    words: np.ndarray
    grams: np.ndarray

    def inputs(self, hashes: np.ndarray, places: np.ndarray, data: np.ndarray) -> np.ndarray:
        """What the network sees of each word: the word, its most toxic and its mean 4-gram."""
        if not len(hashes):
            return np.zeros((0, 3), np.float32)
        low, high = places[0, 0], places[-1, 1]
        odds = np.append(self.grams[_grams(LETTERS_AND_DIGITS[data[low:high]])], np.float32(0))
        spans = np.stack([places[:, 0], np.maximum(places[:, 1] - 3, places[:, 0])], axis=1).ravel() - low
        n = np.diff(spans)[::2]
        known = n > 0
        most, total = (np.where(known, f.reduceat(odds, spans)[::2], 0) for f in (np.maximum, np.add))
        return np.stack([self.words[hashes >> np.uint64(64 - _BITS)], most, total / np.maximum(n, 1)],
                        axis=1).astype(np.float32)


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and text of every window; texts without words have none."""
    per_text = np.where(counts > 0, 1 + np.maximum(counts - WINDOW + STRIDE - 1, 0) // STRIDE, 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    ends = np.cumsum(counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    first = (ends - counts)[text] + number * STRIDE
    return first, np.minimum(first + WINDOW, ends[text]), text


def _index(first: np.ndarray, end: np.ndarray, padding: int) -> np.ndarray:
    """Word of each step and window; ``padding`` behind a window's end."""
    index = first + np.arange(WINDOW)[:, None]
    return np.where(index < end, index, padding)


@dataclass
class ToxicityModel:
    tables: Tables
    weights: dict[str, np.ndarray]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Worst window of each text; 0 for texts without words."""
        data, _ = text_bytes(texts)
        worst = np.zeros(len(texts), np.float32)
        for start, hashes, counts, places in word_places(texts, LETTERS_AND_DIGITS):
            inputs = self.tables.inputs(hashes, places, data)
            first, end, text = _windows(counts)
            for k in range(0, len(first), _WINDOWS_AT_ONCE):
                part = slice(k, k + _WINDOWS_AT_ONCE)
                low, high = first[k], end[part][-1]
                here = np.concatenate([inputs[low:high], np.zeros((1, 3), np.float32)])
                index = _index(first[part] - low, end[part] - low, high - low)
                np.maximum.at(worst, start + text[part], gated_network.score(here, index, self.weights))
        return worst


def _frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many of the texts contain each hashed word and 4-gram."""
    data, _ = text_bytes(texts)
    words, grams = np.zeros(1 << _BITS), np.zeros(1 << _BITS)
    for _, hashes, counts, places in word_places(texts, LETTERS_AND_DIGITS):
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends):
            if start < end:
                words[np.unique(hashes[start:end] >> np.uint64(64 - _BITS))] += 1
                grams[np.unique(_grams(LETTERS_AND_DIGITS[data[places[start, 0]:places[end - 1, 1]]]))] += 1
    return words, grams


def _examples(texts: pa.Array, tables: Tables, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """As network inputs, the most suspicious window of each text, and a random one."""
    data, _ = text_bytes(texts)
    examples = [], []
    for _, hashes, counts, places in word_places(texts, LETTERS_AND_DIGITS):
        first, end, text = _windows(counts)
        if not len(first):
            continue
        inputs = np.concatenate([tables.inputs(hashes, places, data), np.zeros((1, 3), np.float32)])
        windows = inputs[_index(first, end, len(hashes))]
        for chosen, by in zip(examples, (np.maximum(windows, 0).sum(axis=(0, 2)), rng.random(len(first)))):
            order = np.lexsort([by, text])
            chosen.append(windows[:, order[np.append(np.diff(text) > 0, True)]])
    return tuple(np.concatenate(chosen, axis=1) for chosen in examples)


def fit(toxic: pa.Array, clean: pa.Array) -> ToxicityModel:
    """Fit tables and network to texts of both labels.

    For its own training windows a text does not count in the tables, so the
    network learns from words as it will meet them in new texts.
    """
    rng = np.random.default_rng(7)
    counts = {"toxic": _frequencies(toxic), "clean": _frequencies(clean)}
    balance = len(toxic) / len(clean)

    def tables(less_toxic: int = 0, less_clean: int = 0) -> Tables:
        return Tables(*[(np.log(np.maximum(t - less_toxic, 0) + _SMOOTHING)
                         - np.log(np.maximum(c - less_clean, 0) * balance + _SMOOTHING)).astype(np.float32)
                        for t, c in zip(counts["toxic"], counts["clean"])])

    # Of a toxic text only the most suspicious window is taken to be toxic.
    toxic_windows, _ = _examples(toxic, tables(less_toxic=1), rng)
    suspicious, usual = _examples(clean, tables(less_clean=1), rng)
    # A clean word stays clean however often it is repeated.
    worst_word = suspicious.max(axis=2).argmax(axis=0)
    repeated = np.repeat(suspicious[worst_word, np.arange(len(worst_word))][None], WINDOW, axis=0)
    inputs = [toxic_windows, toxic_windows, suspicious, usual, repeated]
    wanted = [np.full(x.shape[1], float(k < 2), np.float32) for k, x in enumerate(inputs)]
    return ToxicityModel(tables(), gated_network.train(
        np.concatenate(inputs, axis=1), np.concatenate(wanted), TRAINING_STEPS))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit the model on a sample of labelled documents; None unless both labels occur.

    The sample is drawn by a hash of the id: about ``SAMPLE_PER_LABEL``
    documents of each label, none longer than ``LONGEST_SAMPLE`` characters,
    whatever the tables' size.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = dict(known.groupBy("toxic").count().collect())
    if not counts.get(0) or not counts.get(1):
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = stored(known.where(draw < F.when(F.col("toxic") == 1, SAMPLE_PER_LABEL / counts[1])
                                .otherwise(SAMPLE_PER_LABEL / counts[0])), "toxicity_sample")
    texts = (docs.select("doc_id", "text").where(F.length("text").between(1, LONGEST_SAMPLE))
             .join(sample, "doc_id").select("toxic", "text").toArrow().sort_by([("toxic", "ascending"), ("text", "ascending")]))
    toxic, clean = (texts.filter(pa.compute.equal(texts["toxic"], k))["text"].combine_chunks() for k in (1, 0))
    return fit(toxic, clean) if len(toxic) and len(clean) else None


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = model.scores(batch.column("text")) if model else np.zeros(batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores.astype(float))], names=["row", "score"])


def scored(docs: DataFrame, model: ToxicityModel | None, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` (as ``row``) with the ``score`` of its whole text, from 0 to 1.

    Null texts, texts without words, and all texts where there is no model score 0.
    """
    return map_texts(docs, partial(_score, model=model), "score double", keep)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of the training."""
    docs = documents(spark, data_dir)
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(docs, labels.where(~held_out))
    return scored(docs, model, ["doc_id"]).select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
