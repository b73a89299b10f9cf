from __future__ import annotations

import random
from collections import defaultdict

import pytest

from storeline.llm.mixing import copies, mix, source_plan, source_targets


def brute_targets(sizes, weights=(5, 2, 1), volume=1.5, most=2.0):
    """Share by weight, stop what is over its cap, share the excess again."""
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, open_, target = sum(sizes.values()) * volume, set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        for s in over or set(open_):
            target[s] = most * sizes[s] if over else left * weight[s] / total
        open_ -= set(target)
        left -= sum(target[s] for s in over)
        if not over:
            break
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100, None: 100}, {"a": 1, "b": 1000, "c": 5, "d": 7, "e": 0},
    {"a": 10}, {"b": 0}, {"ä": 50, "z": 60, "Z": 70, "": 3}])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(brute_targets(sizes))


def test_mix_repeats_whole_documents_near_the_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("w" * rng.randint(1, 9) for _ in range(rng.randint(1, 60))), f"s{min(i % 9, 3)}", "x")
            for i in range(3000)]
    rows += [(None, "a b", None, "x"), (7, None, "s0", "x"), (7, None, "s0", "x"), (8, " \n", "empty", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rate string").repartition(4)
    plan = source_plan(docs)
    taken = copies(docs, plan).select("row.doc_id", "row.source", "row.text", "copies", "target").collect()
    assert len(taken) == len(rows)
    words, target = defaultdict(int), {}
    for r in taken:
        assert 0 <= r.copies <= 2
        words[r.source] += r.copies * len((r.text or "").split())
        target[r.source] = r.target
    for source in ("s0", "s1", "s2", "s3"):
        assert words[source] == pytest.approx(target[source], rel=0.03)
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in taken)
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, mix(docs.repartition(2)).collect()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(docs).collect() == []
