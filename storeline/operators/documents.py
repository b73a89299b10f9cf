"""Aggregates over typed sales documents (``sold_at, amount_exact, card_store, fields``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.text import exact_total, utc_date
from storeline.operators.members import sale_date

ONLINE_STORE = "9998"


def calendar_day_totals(docs: DataFrame, by_store: bool = True) -> DataFrame:
    """Documents and exact amount per calendar day (UTC) and card-issuing store."""
    day = utc_date(F.col("sold_at"))
    keys = [F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day")]
    if by_store:
        keys.append(F.col("card_store"))
    return docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("txn_count"),
                                   exact_total(F.col("amount_exact")).alias("total_amount"))


def online_daily_totals(docs: DataFrame, store: str = ONLINE_STORE) -> DataFrame:
    """Day totals of one card-issuing store, compared as text.

    The store filter sits below the aggregate, so Catalyst pushes it to the scan.
    """
    return calendar_day_totals(docs.where(F.col("card_store") == F.lit(store)))


def daily_rollup(docs: DataFrame) -> DataFrame:
    """Documents and exact amount per calendar date."""
    return docs.groupBy(utc_date(F.col("sold_at")).alias("sale_date")).agg(
        F.count(F.lit(1)).alias("txn_count"), exact_total(F.col("amount_exact")).alias("total_amount"))


def store_counts(docs: DataFrame) -> DataFrame:
    return docs.groupBy("card_store").agg(F.count(F.lit(1)).alias("txn_count"))


def cross_store(docs: DataFrame) -> DataFrame:
    """Transactions and amount per card-issuing store and store of sale."""
    spend = F.try_element_at(F.col("fields"), F.lit("info:cdmxfmktid"))
    return docs.groupBy(F.col("card_store"), spend.alias("spend_store")).agg(
        F.count(F.lit(1)).alias("txn_count"), exact_total(F.col("amount_exact")).alias("total_amount"))


def online_share(docs: DataFrame, store: str = ONLINE_STORE) -> DataFrame:
    """All and online transactions and amount per calendar date, with the online share."""
    online = F.col("card_store") == F.lit(store)
    out = docs.groupBy(utc_date(F.col("sold_at")).alias("sale_date")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        exact_total(F.col("amount_exact")).alias("total_amount"),
        F.count_if(F.coalesce(online, F.lit(False))).alias("online_txn"),
        exact_total(F.when(online, F.col("amount_exact"))).alias("online_amount"))
    return out.withColumn("online_share", F.col("online_txn") / F.col("txn_count"))


def summary_differences(stats: DataFrame, rollup: DataFrame) -> DataFrame:
    """The daily statistics beside the daily rollup, date by date; texts that are no date share a row without one."""
    def part(df: DataFrame, date: Column, ours: str, theirs: str) -> DataFrame:
        none = [F.lit(None).cast("bigint").alias(f"{theirs}_txn"), F.lit(None).cast("double").alias(f"{theirs}_amount")]
        return df.select(date.alias("sale_date"),
                         F.col("txn_count").alias(f"{ours}_txn"), F.col("total_amount").alias(f"{ours}_amount"), *none)

    rows = part(stats, sale_date(F.col("sale_day")), "stats", "docs").unionByName(part(rollup, F.col("sale_date"), "docs", "stats"))
    names = ("stats_txn", "stats_amount", "docs_txn", "docs_amount")
    both = rows.groupBy("sale_date").agg(*[F.sum(name).alias(name) for name in names])
    txn, amount, docs_txn, docs_amount = (F.coalesce(F.col(name), F.lit(0)) for name in names)
    return both.select("*", (txn - docs_txn).alias("txn_diff"), (amount - docs_amount).alias("amount_diff"))


def monthly_report(docs: DataFrame, online_store: str = ONLINE_STORE) -> DataFrame:
    """Per month and store of sale, and per month for the company: sales, members, online amount, rank and the month before.

    Documents without a store of sale are a store of their own; the company's row
    counts a member of several stores once.
    """
    month = F.trunc(utc_date(F.col("sold_at")), "month").alias("month")
    sales = docs.select(month, F.try_element_at("fields", F.lit("info:cdmxfmktid")).alias("spend_store"),
                        F.try_element_at("fields", F.lit("info:cdmno")).alias("member_no"), "amount_exact",
                        F.when(F.col("card_store") == online_store, F.col("amount_exact")).alias("online"))
    measures = [F.count(F.lit(1)).alias("txn_count"), exact_total(F.col("amount_exact")).alias("total_amount"),
                exact_total(F.col("online")).alias("online_amount"), F.count_distinct("member_no").alias("member_count")]
    rows = (sales.groupBy("month", "spend_store").agg(*measures).withColumn("is_total", F.lit(False))
            .unionByName(sales.groupBy("month").agg(*measures).withColumn("is_total", F.lit(True)), allowMissingColumns=True))
    in_time = Window.partitionBy("is_total", "spend_store").orderBy("month")
    before = F.when(F.lag("month").over(in_time) == F.add_months("month", -1), F.lag("total_amount").over(in_time))
    rank = F.rank().over(Window.partitionBy("month", "is_total").orderBy(F.desc("total_amount")))
    return rows.select("month", "is_total", "spend_store", "txn_count", "total_amount", "online_amount", "member_count",
                       before.alias("previous_amount"), F.when(~F.col("is_total"), rank).alias("amount_rank"))
