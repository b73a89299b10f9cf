"""Language identification with string kernels.

Two texts are as alike as the byte n-grams that occur in both (a blended
spectrum of several lengths, presence only).  A sample of documents serves as
landmarks: every text is described by its kernel values against them, and one
ridge regression per language, fitted on these values, scores it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import documents, id_remainder, map_texts

# Lengths of the n-grams, in bytes of the lower-case text.
SPECTRUM = (1, 2, 3)
# n-grams are hashed to this many features.
FEATURES = 1 << 15
# Labelled documents that the model is fitted on, about, of each language.
SAMPLE_PER_LANGUAGE = 400
# Documents of the sample that serve as landmarks, of each language.
LANDMARKS_PER_LANGUAGE = 40
RIDGE = 1e-3
# Texts that are scored by one matrix product.
BATCH = 128
UNKNOWN = "und"
# Texts that no language scores as high are rejected; 0.5 is where a language's regression is undecided.
LEAST_SCORE = 0.35


def _present(text: str) -> np.ndarray:
    """Which n-gram features occur in the whole text."""
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    seen = np.zeros(FEATURES, bool)
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, max(SPECTRUM) + 1):
        if len(data) < n:
            break
        gram = (gram[:len(data) - n + 1] << np.uint32(8)) | data[n - 1:]
        if n in SPECTRUM:
            seen[((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - 15)] = True
    return seen


@dataclass
class LanguageModel:
    languages: list[str]
    features: np.ndarray  # those that occur in a landmark
    landmarks: np.ndarray  # features x landmarks, columns of length 1
    weights: np.ndarray  # landmarks x languages

    def kernel(self, present: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(present.sum(axis=1), 1)).astype(np.float32)
        return present[:, self.features].astype(np.float32) @ self.landmarks / size[:, None]

    def scores(self, present: np.ndarray) -> np.ndarray:
        """0 to 1 for each text and language."""
        return np.clip((self.kernel(present) @ self.weights + 1) / 2, 0, 1)


def fit(present: np.ndarray, languages: list[str]) -> LanguageModel:
    """Ridge regression of each language against the rest on Nyström features."""
    names = sorted(set(languages))
    labels = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(labels == k)[:LANDMARKS_PER_LANGUAGE] for k in range(len(names))])
    columns = present[chosen]
    features = np.flatnonzero(columns.any(axis=0))
    norm = np.sqrt(np.maximum(columns.sum(axis=1), 1)).astype(np.float32)
    model = LanguageModel(names, features, (columns[:, features] / norm[:, None]).T.astype(np.float32), np.empty(0))
    against = model.kernel(present).astype(np.float64)
    within = against[chosen]
    targets = np.where(labels[:, None] == np.arange(len(names)), 1.0, -1.0)
    system = against.T @ against + RIDGE * len(labels) * (within + within.T) / 2
    system += 1e-6 * np.trace(system) / len(system) * np.eye(len(system))
    model.weights = np.linalg.solve(system, against.T @ targets).astype(np.float32)
    return model


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [np.packbits(_present(x.as_py())).tobytes() for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(bits, pa.binary())], names=["lang", "bits"])


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit the model on a sample of ``labelled``; None where no row has a language and a text.

    The sample is drawn by a hash of the id, about ``SAMPLE_PER_LANGUAGE`` rows
    of each language whatever the table's size.  Whole texts become n-gram
    bitmaps of fixed size where they are read; only those reach Spark's driver.
    """
    rows = labelled.select("lang", "text", (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)).alias("draw"))
    rows = rows.where("lang is not null and text is not null")
    counts = rows.groupBy("lang").count().collect()
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts for x in (lang, SAMPLE_PER_LANGUAGE / n)])
    # A language of few rows gives all of them, so each language is in the sample but for rare bad luck.
    sample = (rows.where(F.col("draw") < share[F.col("lang")]).select("lang", "text")
              .mapInArrow(_bitmaps, "lang string, bits binary").toArrow().sort_by([("lang", "ascending"), ("bits", "ascending")]))
    if not sample.num_rows:
        return None
    present = np.unpackbits(np.frombuffer(b"".join(sample["bits"].to_pylist()), np.uint8)).reshape(-1, FEATURES)
    return fit(present.astype(bool), sample["lang"].to_pylist())


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        best, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for start in range(0, len(texts) if model else 0, BATCH):
            part = texts[start:start + BATCH].to_pylist()
            known = [k for k, text in enumerate(part) if text and any(map(str.isalpha, text))]
            if known:
                scores = model.scores(np.stack([_present(part[k]) for k in known]))
                for k, row in zip(known, scores):
                    best[start + k], score[start + k] = model.languages[row.argmax()], float(row.max())
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(best), pa.array(score)],
                                         names=["row", "lang_pred", "score"])


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` (as ``row``) with ``lang_pred`` and ``score``, read from its whole text.

    Texts that are null or have no letter get ``und`` and score 0, and so does
    every text when there is no model.
    """
    return map_texts(docs, partial(_predict, model=model), "lang_pred string, score double", keep)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in a language that their own labels teach; the others are rejected.

    Without any label there is nothing to judge by, and all rows stay.
    """
    model = train(docs)
    if model is None:
        return docs
    return (identify(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
            .select("row.*"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the ids is held out of the training."""
    docs = documents(spark, data_dir)
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = train(docs.where(~held_out))
    return identify(docs, model, ["doc_id"]).select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
