"""Forecast of each store's daily sales amount two weeks ahead.

A day's forecast is a weighted sum of what the store sold before: its means over
eight and over two weeks, the mean of the same weekday, and the amount 14 days
earlier.  The weights are the same for all stores.  They are fitted to earlier
fortnights, each forecast only from what was known before it.
"""

from __future__ import annotations

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.text import exact_total
from storeline.operators.members import dated

HORIZON = 14
HISTORY = 56
TRAINED_ON = 4  # fortnights
FEATURES = ["mean_8_weeks", "mean_2_weeks", "mean_weekday", "fortnight_before"]


def daily_amounts(sales: DataFrame) -> DataFrame:
    """Exact amount per store and calendar date; sales without a date are left out."""
    return dated(sales).groupBy("spend_store", "sale_date").agg(exact_total(F.col("amount")).alias("amount"))


def features(daily: DataFrame, known: list[datetime.date]) -> DataFrame:
    """For every store and each date in ``known``: the 14 days after it, described by the eight weeks up to it."""
    stores = daily.select("spend_store").distinct().select("spend_store", F.explode(F.lit(known)).alias("known"))
    days_ago = F.date_diff("known", "sale_date")
    recent = (daily.withColumn("known", F.explode(F.lit(known))).where(days_ago.between(0, HISTORY - 1))
              .groupBy("spend_store", "known").agg(F.map_from_entries(F.collect_list(F.struct(days_ago, "amount"))).alias("sold")))

    def mean(first, step: int, n: int):
        """Mean amount of ``n`` days, from ``first`` days ago on and every ``step`` days back."""
        days = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.coalesce(F.try_element_at("sold", first + k * step), F.lit(0.0)))
        return F.aggregate(days, F.lit(0.0), lambda a, b: a + b) / n

    ahead, none = F.col("ahead"), F.lit(0)
    described = (mean(none, 1, HISTORY), mean(none, 1, HORIZON), mean(F.pmod(F.lit(HORIZON) - ahead, F.lit(7)), 7, HISTORY // 7),
                 mean(F.lit(HORIZON) - ahead, 1, 1))
    return (stores.join(recent, ["spend_store", "known"], "left")
            .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
            .select("spend_store", F.date_add("known", ahead).alias("sale_date"),
                    *[F.coalesce(value, F.lit(0.0)).alias(name) for name, value in zip(FEATURES, described)]))


def fitted_weights(daily: DataFrame, known: datetime.date) -> list[float]:
    """Weights of the features, from the fortnights up to ``known``."""
    first = daily.agg(F.min("sale_date")).first()[0]
    starts = [known - datetime.timedelta(days=HORIZON * k) for k in range(1, TRAINED_ON + 1)]
    starts = [start for start in starts if first and start >= first]
    if not starts:
        return [0.0, 0.0, 0.0, 1.0]
    sold = (features(daily, starts).join(daily, ["spend_store", "sale_date"], "left")
            .withColumn("amount", F.coalesce("amount", F.lit(0.0))))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sold)
    return LinearRegression(labelCol="amount", fitIntercept=False, regParam=1e-6).fit(rows).coefficients.toArray().tolist()


def store_forecast(daily: DataFrame) -> DataFrame:
    """The last 14 known days of each store with a forecast made before them, and a forecast of the next 14."""
    last = daily.agg(F.max("sale_date")).first()[0]
    if last is None:
        return daily.select("spend_store", "sale_date", F.col("amount").alias("actual_amount"), F.col("amount").alias("forecast_amount"))

    def forecast(known: datetime.date) -> DataFrame:
        before = daily.where(F.col("sale_date") <= F.lit(known))
        weights = fitted_weights(before, known)
        # Stores that open later get a forecast too, of nothing.
        return features(daily, [known]).select(
            "spend_store", "sale_date", sum(F.col(name) * weight for name, weight in zip(FEATURES, weights)).alias("forecast_amount"))

    backtest = forecast(last - datetime.timedelta(days=HORIZON))
    actual = F.when(F.col("sale_date") <= F.lit(last), F.coalesce("amount", F.lit(0.0)))
    return (backtest.unionByName(forecast(last)).join(daily, ["spend_store", "sale_date"], "left")
            .select("spend_store", "sale_date", actual.alias("actual_amount"), "forecast_amount"))
