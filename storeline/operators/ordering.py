"""Positions in an order over a whole table, without a task that sees all rows.

The rows are dealt into ranges of the order, each range is sorted by its own
task, and the sizes of the ranges before it give the position of its first row.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.session import run_dir

# Spark numbers the rows of a partition from its id times 2^33.
_RANGE_BITS = 33


def numbered(rows: DataFrame, order: list[Column], name: str = "number", within: list[Column] | None = None) -> DataFrame:
    """``rows`` with their 0-based position in ``order`` as column ``name``.

    ``within`` orders rows further that are equal in ``order``; unlike the
    columns of ``order``, it is not sampled to find the ranges, so it may be
    long.  Rows equal in everything get different positions, in any order.
    """
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, "ordered")
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order, *(within or []))
    # Written once: where a range ends may differ between two runs of the same plan.
    ranges.select(F.monotonically_increasing_id().alias("at"), F.struct(*rows.columns).alias("row")).write.parquet(path)
    placed = spark.read.schema(f"at bigint, row {rows.schema.simpleString()}").parquet(path)
    placed = placed.withColumn("range", F.shiftright("at", _RANGE_BITS))
    sizes = sorted(tuple(r) for r in placed.groupBy("range").count().collect())  # one row for each range
    starts = accumulate((size for _, size in sizes), initial=0)
    shifts = spark.createDataFrame([(of, start - (of << _RANGE_BITS)) for (of, _), start in zip(sizes, starts)],
                                   "range bigint, shift bigint")
    return (placed.join(F.broadcast(shifts), "range")
            .select("row.*", (F.col("at") + F.col("shift")).alias(name)))
