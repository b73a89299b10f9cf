"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_every(df: DataFrame, listing: DataFrame, item, alias: str) -> DataFrame:
    """Pair every row of ``df`` with every ``item`` of a configuration list.

    The list (sites, runs: kept by hand or one entry a night) is gathered once
    into a sorted array that travels with the plan as a scalar subquery;
    exploding it needs no join.
    """
    values = listing.select(F.array_sort(F.collect_list(item))).scalar()
    return df.select("*", F.explode(values).alias(alias))


def ordered_join(items, sep: str = ","):
    """Join the ``text`` field of an array of ``(order, text)`` structs in order."""
    return F.array_join(F.transform(F.array_sort(items), lambda x: x["text"]), sep)
