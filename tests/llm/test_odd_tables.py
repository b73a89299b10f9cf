"""Every step that passes documents on takes odd rows, odd column names and missing labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storeline.llm import decontamination
from storeline.llm.mixing import mix
from storeline.llm.near_duplicates import one_of_each
from storeline.llm.repeated_lines import without_copied_lines
from storeline.llm.repeated_passages import without_repeats

SCHEMA = "doc_id long, text string, lang string, source string, row string, `a.b` string, spans string"
ROWS = [(1, "one two three four five six", None, "web", "r", "d", "s"), (2, None, None, None, "r", "d", "s"),
        (3, "", None, "web", None, None, None), (4, "seven eight nine ten eleven twelve", None, None, "r", "d", "s"),
        (5, "one two three four five six", None, "web", "r", "d", "s")]


@pytest.mark.parametrize("step", [mix, one_of_each, without_copied_lines, without_repeats])
def test_columns_keep_their_names(spark, step):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = step(docs)
    kept = kept.select("row.*") if step in (without_copied_lines, without_repeats) else kept
    assert kept.columns == docs.columns
    assert {r["a.b"] for r in kept.where("doc_id = 4 OR doc_id = 1").collect()} <= {"d"}


@pytest.mark.parametrize("n", [len(ROWS), 0])
def test_pipeline_takes_odd_and_empty_tables(spark, scratch, n):
    spark.createDataFrame(ROWS, SCHEMA).limit(n).write.parquet(f"{scratch}/documents.parquet")
    (spark.createDataFrame([(1, "seven eight nine ten eleven twelve"), (2, None)], "item_id long, text string")
     .write.parquet(f"{scratch}/benchmark.parquet"))
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "odd_stage")
        left[name] = sorted(r.doc_id for r in docs.select(F.col("doc_id")).collect())
    assert list(left.values()) == ([[1, 2, 3, 4, 5], [1, 2, 3, 4], [1, 2, 3]] if n else [[], [], []])
    tokens = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in tokens} <= {1, 2, 3} and bool(tokens) == bool(n)


def test_a_search_that_misses_too_much_is_an_error(monkeypatch):
    items = [(k, np.arange(k * 100, k * 100 + 15, dtype=np.uint64)) for k in range(200)]
    assert decontamination.build_index(items).walks
    monkeypatch.setattr(decontamination, "MOST_WALKS", 1)
    monkeypatch.setattr(decontamination, "RECALL", 1.0)
    with pytest.raises(ValueError, match="miss"):
        decontamination.build_index(items)
