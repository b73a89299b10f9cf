from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storeline.llm import repeated_passages as rp
from storeline.llm.suffix_array import same_prefix, suffix_array


@pytest.mark.parametrize("alphabet, size", [("ab", 300), ("a", 50), ("abcdefgh", 2000), ("zyx", 400)])
def test_suffix_array_sorts_suffixes(alphabet, size):
    rng = random.Random(size)
    for _ in range(20):
        text = bytes(ord(rng.choice(alphabet)) for _ in range(rng.randint(0, size))) + b"\xff"
        order = suffix_array(np.frombuffer(text, np.uint8), len(text))
        assert sorted(order.tolist()) == list(range(len(text)))
        found = [text[k:] for k in order]
        assert [x.ljust(size + 9, b"\xff") for x in found] == sorted(x.ljust(size + 9, b"\xff") for x in found)
        same = same_prefix(order, np.frombuffer(text, np.uint8), 12)
        assert same.tolist() == [len(a) >= 12 and a[:12] == b[:12] for a, b in zip(found, found[1:])]


def brute(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        text = (text or "").encode()
        cut = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if text[k:k + length] in seen:
                cut[k:k + length] = b"\1" * length
            seen.add(text[k:k + length])
        kept = bytes(x for x, c in zip(text, cut) if not c)
        spans = sum(1 for k, c in enumerate(cut) if c and (k == 0 or not cut[k - 1]))
        out.append((doc_id, len(text), sum(cut), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def test_removed_bytes_equal_brute_force(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["the", "of", "ñandú", "und", "to", "ere", "ation"]) + rng.choice("abcdef") for _ in range(n))
    passages = [prose(n) for n in (12, 20, 25, 60, 200)]
    rows = [(k, prose(rng.randint(0, 40)) + "".join(rng.choice([*passages, rng.choice(passages)[3:-5], prose(30)])
                                                    for _ in range(rng.randint(0, 4)))) for k in range(250)]
    rows += [(300 + k, rows[7][1]) for k in range(20)]
    rows += [(400, None), (401, ""), (402, "x" * 700), (403, "x" * 99), (404, "ab" * 300), (405, "\0" * 250), (None, passages[3]),
             (-5, passages[4] + "end"), (406, prose(9000) + passages[2])]
    folder = str(tmp_path / "rows")
    (spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{folder}/documents.parquet"))
    got = rp.repeated_passage_report(spark, folder).collect()
    assert sorted(map(tuple, got), key=repr) == brute(rows, rp.LENGTH)


def test_pieces_and_clashing_names(spark, monkeypatch):
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefgh") for _ in range(4000))
    monkeypatch.setattr(rp, "HASHED", 512)
    _, starts, counts, _ = rp.anchored(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
    assert np.array_equal(starts[1:], starts[:-1] + counts[:-1]) and starts[-1] + counts[-1] == len(text) - rp.LENGTH + 1
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "y"), (2, text[50:], "x")], "doc_id long, text string, kept string")
    cut = rp.without_repeats(docs).select("row.*", F.octet_length("kept").alias("n")).collect()
    assert sorted((r.doc_id, r.kept, r.n) for r in cut) == [(1, "x", 4000), (1, "y", 4000), (2, "x", 0)]
    assert rp.without_repeats(docs.limit(0)).collect() == []


def test_strings_are_whole_however_texts_are_batched(monkeypatch):
    monkeypatch.setattr(rp, "HASHED", 512)
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 1500))) for _ in range(60)]
    found = pa.Table.from_batches(rp._anchors(iter([pa.record_batch({"doc_id": list(range(60)), "text": texts})]))).to_pylist()
    wanted = [[x["start"] for x in found if x["doc_id"] == k] for k in range(60)]
    order = rng.sample(range(60), 60)
    batches = [pa.record_batch({"row": pa.array(part, pa.int64()), "text": pa.array([texts[k] for k in part], pa.string()),
                                "starts": pa.array([wanted[k] for k in part], pa.list_(pa.int64()))})
               for part in (order[:7], order[7:30], order[30:])]
    reached = {k: set() for k in range(60)}
    for x in pa.Table.from_batches(rp._strings(iter(batches))).to_pylist():
        reached[x["row"]].update(range(x["start"], x["start"] + len(x["string"]) - rp.LENGTH + 1))
    assert all(reached[k] == set(range(len(text) - rp.LENGTH + 1)) for k, text in enumerate(texts))


def test_what_is_found_per_document_is_shuffled_once(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = rp.without_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    # Anchors, strings, two groups by id, and the texts for each of two joins.
    assert plan.count("Exchange ") == 6
