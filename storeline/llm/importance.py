"""Drawing documents that look like a target: importance resampling over hashed words.

Every word and pair of words falls into one of 10,000 buckets.  How much more
common a bucket is in the target than in the corpus is its gain; a document's
weight is the mean gain of its features.  With Gumbel noise on the weights, the
highest scores are a random draw in proportion to importance.  Their number is
met exactly: the lowest score that is drawn is searched for by counting, so no
task sorts or collects all scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import documents, map_texts, stored
from storeline.operators.ordering import numbered

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
# Thresholds that one counting job tries at once: four halvings of the interval.
TRIED_AT_ONCE = 15

# A-Z as a-z; all other ASCII characters but a-z and 0-9 part words.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def feature_buckets(text: str) -> np.ndarray:
    """Bucket of every word of ``text``, then of every two neighbouring words joined by a space."""
    words = text.encode().translate(_LOWER).split()
    single = list(map(crc32, words))
    # The checksum of a pair goes on from that of its first word.
    pairs = map(crc32, [b" " + word for word in words[1:]], single)
    return np.array([*single, *pairs], np.int64) % BUCKETS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            counts += np.bincount(feature_buckets(text.as_py() or ""), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    counted = texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.collect():  # a row for each bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [feature_buckets(text.as_py() or "") for text in batch.column("text")]
        sizes = [len(x) for x in features]
        weights = [int(gains[x].sum()) // len(x) if len(x) else 0 for x in features]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())],
                                         names=["row", "n_features", "weight"])


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, always the same for a document and a seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296.0)))


def least_reached(rows: DataFrame, value: Column, wanted: int) -> int | None:
    """The greatest number that at least ``wanted`` of ``rows`` reach in ``value``; None without so many rows.

    The interval of possible numbers shrinks by counting the rows above several
    thresholds in one job, until one number is left.
    """
    low, high, n = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    if wanted < 1 or n < wanted:
        return None
    while low < high:  # low is reached by enough rows, nothing above high is
        width = high - low
        tried = sorted({low + max(1, width * k // (TRIED_AT_ONCE + 1)) for k in range(1, TRIED_AT_ONCE + 1)} | {high})
        reached = rows.agg(*[F.count_if(value >= t) for t in tried]).first()
        enough = [t for t, count in zip(tried, reached) if count >= wanted]
        low, high = enough[-1] if enough else low, next((t - 1 for t, c in zip(tried, reached) if c < wanted), high)
    return low


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
              seed: int = SEED) -> DataFrame:
    """Every document with its weight and score, and its rank if it is drawn.

    Returns the documents' columns but ``text`` as ``row``, and ``n_features``,
    ``weight``, ``score`` and ``rank`` (1 for the highest score; null if not
    drawn).  Drawn are ``percent`` of the documents with at least
    ``least_words`` words, rounded down.  Equal scores go by the smaller
    ``doc_id``, a null one first; rows that share an id and a score at the limit
    are all drawn.  Null and empty texts have no features and weight 0.  Empty
    tables are allowed on both sides.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = map_texts(docs, partial(_weigh, gains=gains), "n_features long, weight long",
                        [c for c in docs.columns if c != "text"])
    doc_id = F.col("row.doc_id")
    scores = stored(weighed.withColumn("score", F.col("weight") + noise(doc_id, seed)), "importance")
    # n words have 2n - 1 features.
    able = scores.where(F.col("n_features") >= 2 * least_words - 1)
    wanted = able.count() * percent // 100
    score, place = F.col("score"), -F.coalesce(doc_id, F.lit(-(1 << 62)))
    limit = least_reached(able, score, wanted)
    if limit is None:
        drawn = F.lit(False)
    else:
        tied = able.where(score == limit)
        last = least_reached(tied, place, wanted - able.where(score > limit).count())
        drawn = (F.col("n_features") >= 2 * least_words - 1) & ((score > limit) | ((score == limit) & (place >= last)))
    ranked = numbered(scores.where(drawn), [score.desc(), place.desc()], "rank")
    return (ranked.withColumn("rank", F.col("rank") + 1)
            .unionByName(scores.where(~drawn).withColumn("rank", F.lit(None).cast("long"))))


def resampling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the documents that look most like the benchmark's texts."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return (resampled(documents(spark, data_dir).select("doc_id", "text"), target)
            .select("row.doc_id", "n_features", "weight", "score", "rank"))
