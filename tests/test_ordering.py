from __future__ import annotations

import random

from pyspark.sql import functions as F

from storeline.operators.ordering import numbered


def test_positions_follow_the_order_over_all_partitions(spark):
    rng = random.Random(3)
    values = [rng.choice([None, *range(50)]) for _ in range(3000)]
    rows = spark.createDataFrame([(v, rng.random()) for v in values], "v int, at double").repartition(7)
    got = numbered(rows, [F.col("v").asc_nulls_first()], "n", [F.col("at")]).collect()
    assert sorted(r.n for r in got) == list(range(3000))
    in_order = [(r.v is not None, r.v or 0, r["at"]) for r in sorted(got, key=lambda r: r.n)]
    assert in_order == sorted(in_order)


def test_empty_table(spark):
    assert numbered(spark.createDataFrame([], "v int"), [F.col("v")]).collect() == []
