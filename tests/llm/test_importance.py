from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from storeline.llm.importance import least_reached, resampled, resampling_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(docs: dict, target: list, percent=25, least_words=20, seed=7) -> dict:
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)

    def buckets(text):
        return [crc32(x.encode()) % 10_000 for x in features(text)[0]]

    s = Counter(b for text in docs.values() for b in buckets(text))
    t = Counter(b for text in target for b in buckets(text))
    rows = {}
    for doc_id, text in docs.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
                 for b in buckets(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = [doc_id for doc_id, text in docs.items() if features(text)[1] >= least_words]
    for rank, doc_id in enumerate(sorted(able, key=lambda d: (-rows[d][2], d))[:len(able) * percent // 100], 1):
        rows[doc_id][3] = rank
    return {doc_id: tuple(row) for doc_id, row in rows.items()}


def test_small_texts_equal_brute_force(spark):
    rng = random.Random(8)
    words = ["Apfel", "été", "x1", "THE", "the", "a_b", "漢字、", "½", "\x00", "—"]
    docs = {i: " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 19, 20, 21, 60]))) for i in range(300)}
    docs |= {-5: None, 1000: "", 1001: "lone", 1002: "the " * 50_000}
    target = ["the x1 the Apfel", None, "", "THE\nthe"]
    rows = spark.createDataFrame([(k, v, 1, 2) for k, v in docs.items()], "doc_id long, text string, rank int, row int")
    got = resampled(rows.repartition(5), spark.createDataFrame([(x,) for x in target], "text string"))
    assert {r.row.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == brute_force(docs, target)


def test_tables_equal_brute_force(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    target = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    got = {r[0]: tuple(r)[1:] for r in resampling_report(spark, sf001).collect()}
    assert got == brute_force(docs, target)


@pytest.mark.parametrize("values", [[3, 3, 3, 3], [-7, 0, 0, 1, 9, 9, 100_000]])
def test_limits_are_found_by_counting(spark, values):
    rows = spark.range(1).select(F.explode(F.lit(values).cast("array<long>")).alias("v"))
    for wanted in {1, 2, len(values) // 2, len(values)} - {0}:
        expected = sorted(values, reverse=True)[wanted - 1] if wanted <= len(values) else None
        assert least_reached(rows, F.col("v"), wanted) == expected
    assert least_reached(rows, F.col("v"), 0) is None


def test_empty_tables_and_repeated_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampled(none, none).collect() == []
    same = spark.createDataFrame([(None, "w " * 30)] * 8, "doc_id long, text string")
    assert all(r["rank"] for r in resampled(same, none).collect())
