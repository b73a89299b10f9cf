from __future__ import annotations

import random
import re

import numpy as np
import pytest

from storeline.llm import near_duplicates as nd
from storeline.llm.components import components


def brute(rows, words, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k:k + words]) for k in range(max(len(w) - words + 1, 1))} if w else set())
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(k)] = min(doc_id, least.get(find(k), doc_id))
    return sorted(((doc_id, len(s), least.get(find(k), doc_id)) for k, ((doc_id, _), s) in enumerate(zip(rows, sets))), key=repr)


@pytest.mark.parametrize("words, percent, rare, block", [(3, 90, 2, 1_000_000), (5, 80, 0, 900), (3, 90, 1000, 2000)])
def test_groups_equal_brute_force(spark, monkeypatch, words, percent, rare, block):
    monkeypatch.setattr(nd, "BLOCK_TOKENS", block)
    monkeypatch.setattr(nd, "BLOCK_SETS", block // 50)
    monkeypatch.setattr(nd, "RARE", rare)
    rng = random.Random(percent + rare)
    prose = lambda n: [f"w{int(rng.paretovariate(0.7)) % 4000}" for _ in range(n)]
    passage = prose(40)
    texts = []
    for n in (1, 2, 3, 9, 12, 40, 60, 150, 400):
        for _ in range(3):
            base = prose(n)
            for _ in range(12):
                copy = list(base)
                for _ in range(rng.randint(0, max(n // 25, 1))):
                    copy[rng.randrange(len(copy))] = rng.choice(["new", f"x{rng.random()}"])
                texts.append(" ".join(copy + (passage if rng.random() < 0.3 else [])))
    rows = list(enumerate(rng.sample(texts, len(texts)), 5)) + [(0, None), (1, ""), (2, " \n"), (3, "a b"), (4, "A\tB"), (4, "a b"), (None, "a b"),
                                      (None, "x y z"), (9999, "l " * 100_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, set string").repartition(3)
    got = nd.near_duplicates(docs, nd.Likeness(words, percent)).collect()
    assert sorted(map(tuple, got), key=repr) == brute(rows, words, percent)


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(1)
    names = rng.sample(range(-10**9, 10**9), 500)
    edges = [(names[k], names[k + 1]) for k in range(199)] + [(names[200], names[k]) for k in range(201, 400)]
    edges += [(names[k], names[k]) for k in range(400, 500)]
    rng.shuffle(edges)
    got = {r.vertex: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    chain, star = min(names[:200]), min(names[200:400])

    assert {x: got.get(x, x) for x in names[:400]} == {x: chain if k < 200 else star for k, x in enumerate(names[:400])}


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(4)
    levels = rng.integers(0, 3, 1 << nd.COUNT_BITS).astype(np.uint8)
    likeness = nd.Likeness(3, 90)
    for _ in range(3000):
        size = int(rng.choice([2, 5, 9, 10, 20, 63, 64, 70, 128, 140, 1000]))
        base = np.unique(rng.integers(1 << 63, size=size + size // 10 + 1, dtype=np.uint64))
        a, b = (np.sort(rng.choice(base, size=len(base) - rng.integers(0, size // 10 + 2), replace=False)) for _ in range(2))
        shared = len(np.intersect1d(a, b))
        if likeness.linked(shared, len(a), len(b)) and shared < max(len(a), len(b)):
            assert len(np.intersect1d(nd.signatures(a, levels, likeness), nd.signatures(b, levels, likeness)))


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{k}" for k in range(80))
    rows = [(3, long, "a"), (2, long + " more", "b"), (2, long + " more", "c"), (7, "something else", "d"), (None, long, "e"),
            (9, None, "f"), (None, None, "g"), (None, "only here", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group string")
    kept = nd.one_of_each(docs)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id, r.text) for r in kept.collect() if r.doc_id)
    assert got == [(2, long + " more"), (7, "something else"), (9, None)]
    assert kept.where("doc_id is null").count() == 2
