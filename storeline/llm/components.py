"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``root``, the smallest vertex of its component, for all vertices but the roots.

    ``edges`` has integer columns ``a`` and ``b`` in any order and number.  Each
    round hangs every vertex's larger neighbours, then its smaller ones, on its
    smallest neighbour, until all hang on their roots.  Rounds grow with the
    logarithm of a component's size, and the edges never become more.
    """
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "components")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
        before = state
        both = current.union(current.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = (both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .distinct())
        least = larger.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        smaller = larger.join(least, F.col("a") == F.col("u")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = stored(smaller.union(least.select("u", "m")).distinct(), "components")
