from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeline.llm import gated_network
from storeline.llm.toxicity import scored, toxicity_report, train


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    w = {k: v.astype(np.float64) for k, v in gated_network.initial(3, rng).items()}
    w = {k: v + rng.normal(0, 0.3, v.shape) for k, v in w.items()}
    x, wanted = rng.normal(size=(6, 5, 3)), np.array([0, 1, 1, 0, 1.0])
    _, grads = gated_network.gradients(x, wanted, w)
    for name, grad in grads.items():
        for at in list(np.ndindex(grad.shape))[::7]:
            step = np.zeros_like(grad)
            step[at] = 1e-5
            high, low = (gated_network.gradients(x, wanted, w | {name: w[name] + s * step})[0] for s in (1, -1))
            assert (high - low) / 2e-5 == pytest.approx(grad[at], rel=1e-4, abs=1e-7)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert len(toxic) > 50
    assert np.mean(toxic) >= 0.9
    assert np.mean(clean) <= 0.03


def test_odd_texts(spark):
    # The insults are made up for the test.
    rows = [(k, f"good words number{k} here " * (k % 5 + 1) + ("you zorgface" if k % 2 else ""), k % 2) for k in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], 1, r[2]) for r in rows] + [(3, 1, 1), (None, 1, 1), (4, 1, None)],
                                   "doc_id long, quality int, toxic int")
    model = train(docs, labels)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, " ?!", "x"), (4, "fine words " * 100_000 + "zorgface you", "x"),
                                 (5, "good words here", "x"), (5, "good words here", "x"), (None, "you zorgface", "x")],
                                "doc_id long, text string, score string")
    got = [(r.row.doc_id, round(r.score, 6)) for r in scored(odd, model).collect()]
    assert [score for doc_id, score in got if doc_id in (1, 2, 3)] == [0, 0, 0]
    assert all(score >= 0.7 for doc_id, score in got if doc_id in (4, None))
    assert all(score < 0.7 for doc_id, score in got if doc_id == 5)
    assert train(docs, labels.where("toxic = 0")) is None
    assert {r.score for r in scored(odd, None).collect()} == {0.0}
    assert scored(odd.limit(0), model).collect() == []
