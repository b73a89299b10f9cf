"""How likely each member card is to be used again within the next 28 days.

A logistic regression over how often and how lately a member bought.  It is
trained on earlier dates whose following 28 days are already known, so a
forecast rests on nothing that happened after it was made.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.operators.members import with_card
from storeline.sources import store

HORIZON = 28
TRAINED_ON = 3  # dates, each 28 days before the next
FEATURES = ["often", "often_lately", "last_month", "days_since"]
MODEL_SCHEMA = "known date, intercept double, weights array<double>"


def visits(sales: DataFrame) -> DataFrame:
    """Number of sales per member and date."""
    return with_card(sales).groupBy("member_no", "sale_date").agg(F.count(F.lit(1)).alias("sales"))


def described(visits: DataFrame, known: list[datetime.date], first: datetime.date) -> DataFrame:
    """Every member seen up to each date in ``known``, by sales since ``first``, and whether they ``returned`` in the 28 days after."""
    ago = F.date_diff("known", "sale_date")

    def often(days) -> Column:
        """Sales of the last ``days`` days, for each 28 of them."""
        return F.log1p(F.coalesce(F.sum(F.when(ago.between(0, days - 1), F.col("sales"))), F.lit(0)) * HORIZON / F.max(days))

    return (visits.withColumn("known", F.explode(F.lit(known))).where(ago >= -HORIZON)
            .groupBy("member_no", "known")
            .agg(often(F.greatest(F.date_diff("known", F.lit(first)) + 1, F.lit(1))).alias("often"), often(F.lit(3 * HORIZON)).alias("often_lately"),
                 often(F.lit(HORIZON)).alias("last_month"), F.log1p(F.min(F.when(ago >= 0, ago))).alias("days_since"),
                 F.bool_or(ago < 0).alias("returned"))
            .where("days_since IS NOT NULL"))


def trained(visits: DataFrame, known: datetime.date, first: datetime.date) -> tuple[float, list[float]]:
    """Intercept and weights from the sales up to ``known``; even odds where these are too few to learn from."""
    dates = [known - datetime.timedelta(days=HORIZON * k) for k in range(1, TRAINED_ON + 1)]
    dates = [date for date in dates if date >= first]
    rows = described(visits.where(F.col("sale_date") <= F.lit(known)), dates, first) if dates else None
    if rows is None or rows.select("returned").distinct().count() < 2:
        return 0.0, [0.0] * len(FEATURES)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.withColumn("label", F.col("returned").cast("double")))
    model = LogisticRegression(regParam=1e-3).fit(rows)
    # Rounded, so that the order in which Spark adds up the rows does not show.
    return round(model.intercept, 6), [round(weight, 6) for weight in model.coefficients.toArray().tolist()]


def model_for(visits: DataFrame, known: datetime.date, first: datetime.date, models: str) -> tuple[float, list[float]]:
    """The newest model in the folder ``models`` that rests on sales up to ``known``, or a new one, which is stored there."""
    spark = visits.sparkSession
    usable = store.read_appended(spark, models, MODEL_SCHEMA).where(F.col("known") <= F.lit(known))
    if found := usable.orderBy(F.desc("known")).first():
        return found.intercept, found.weights
    intercept, weights = trained(visits, known, first)
    store.append(spark.createDataFrame([(known, intercept, weights)], MODEL_SCHEMA), models)
    return intercept, weights


def return_forecast(visits: DataFrame, models: str) -> DataFrame:
    """Forecasts as of the last date of stored :func:`visits` and, with what came true, as of 28 days before."""
    first, last = visits.agg(F.min("sale_date"), F.max("sale_date")).first()
    if last is None:
        return visits.select(F.col("sale_date").alias("as_of"), "member_no", F.lit(0.0).alias("probability"), F.lit(None).cast("boolean").alias("returned"))

    def forecast(known: datetime.date) -> DataFrame:
        intercept, weights = model_for(visits, known, first, models)
        odds = sum((F.col(name) * weight for name, weight in zip(FEATURES, weights)), F.lit(intercept))
        return described(visits, [known], first).select(
            F.col("known").alias("as_of"), "member_no", (1 / (1 + F.exp(-odds))).alias("probability"),
            F.when(F.lit(known < last), F.col("returned")).alias("returned"))

    # The later model is stored first: the earlier forecast cannot use it, but it could use the earlier one.
    latest = forecast(last)
    return forecast(last - datetime.timedelta(days=HORIZON)).unionByName(latest)
