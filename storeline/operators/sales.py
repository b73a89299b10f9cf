"""Aggregates over typed sales rows (``sale_day, member_no, amount, spend_store``).

All measures are plain grouped aggregates: Spark computes partial aggregates
in the scan stage (map-side combine), so a hot key such as the shared walk-in
card collapses to one row per partition before the shuffle.  Money is summed
exactly and converted to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.text import exact_total


def sales_measures(with_members: bool = True) -> list[Column]:
    measures = [F.count(F.lit(1)).alias("txn_count"),
                exact_total(F.col("amount")).alias("total_amount")]
    if with_members:
        measures.append(F.count_distinct("member_no").alias("member_count"))
    return measures


def daily_stats(sales: DataFrame) -> DataFrame:
    """Transactions, exact amount and distinct members per sale day (one aggregate)."""
    return sales.groupBy("sale_day").agg(*sales_measures())


def daily_stats_joined(sales: DataFrame) -> DataFrame:
    """The same statistics as three aggregates joined on the day.

    Kept to check :func:`daily_stats` against the three-query formulation; it
    scans and shuffles three times and should not be used for production runs.
    """
    txn = sales.groupBy("sale_day").agg(F.count(F.lit(1)).alias("txn_count"))
    amount = sales.groupBy("sale_day").agg(exact_total(F.col("amount")).alias("total_amount"))
    members = sales.groupBy("sale_day").agg(F.count_distinct("member_no").alias("member_count"))
    return txn.join(amount, "sale_day").join(members, "sale_day")


def daily_store_stats(sales: DataFrame) -> DataFrame:
    """Statistics per sale day and store of sale."""
    return sales.groupBy("sale_day", "spend_store").agg(*sales_measures())


def approx_daily_members(sales: DataFrame, size_log2: int = 14) -> DataFrame:
    """Exact transactions and distinct members per sale day by a HyperLogLog sketch.

    The sketch is bounded in size whatever the number of members (its error is
    about 0.8 % at this size), and exact while a day has few members.
    """
    # The sketch passes over an empty text, which is a member number like others.
    empty = F.max((F.col("member_no") == "").cast("bigint"))
    return sales.groupBy("sale_day").agg(
        F.count(F.lit(1)).alias("txn_count"),
        (F.hll_sketch_estimate(F.hll_sketch_agg("member_no", size_log2)) + empty).alias("approx_members"))


def member_summary(sales: DataFrame) -> DataFrame:
    """Purchases, exact amount and first and last sale day per member card."""
    return sales.groupBy("member_no").agg(
        F.count(F.lit(1)).alias("txn_count"),
        exact_total(F.col("amount")).alias("total_amount"),
        F.min("sale_day").alias("first_day"),
        F.max("sale_day").alias("last_day"))


def first_row(df: DataFrame, *order_by: str) -> DataFrame:
    """The row with the smallest ordering key (a one-row preview)."""
    return df.orderBy(*order_by).limit(1)


def store_member_overlap(sales: DataFrame) -> DataFrame:
    """Per sale day and store of sale: distinct members, and those who also bought elsewhere that day.

    Members are compared exactly, the default ``'0'`` included, as in the
    daily statistics.  The window counts a member's stores within one day, a
    group no larger than the number of stores.
    """
    pairs = sales.select("sale_day", "spend_store", "member_no").distinct()
    stores = F.count(F.lit(1)).over(Window.partitionBy("sale_day", "member_no"))
    return (pairs.withColumn("stores", stores)
            .groupBy("sale_day", "spend_store")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.count_if(F.col("stores") >= 2).alias("cross_store_members"))
            .withColumn("cross_store_share", F.col("cross_store_members") / F.col("members")))


def member_visit_gaps(sales: DataFrame) -> DataFrame:
    """Per member card: distinct sale dates, first and last date, longest gap in days.

    Only sale days that are calendar dates (``yyyy-MM-dd``) count; members are
    compared exactly, the default ``'0'`` included.  The window runs over one
    member's distinct dates, at most one row per day.
    """
    dates = (sales.select("member_no", F.to_date(F.try_to_timestamp("sale_day", F.lit("yyyy-MM-dd"))).alias("d"))
             .where(F.col("sale_day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.col("d").isNotNull())
             .distinct())
    previous = F.lag("d").over(Window.partitionBy("member_no").orderBy("d"))
    return (dates.withColumn("gap", F.date_diff("d", previous))
            .groupBy("member_no")
            .agg(F.count(F.lit(1)).alias("sale_dates"),
                 F.min("d").alias("first_date"),
                 F.max("d").alias("last_date"),
                 F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days")))
