"""Member scores and retention over typed sales (``sale_day, member_no, amount``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.text import exact_total, parse_sale_time, utc_date
from storeline.operators.ordering import numbered

NO_CARD = "0"
LEVELS = 5


def sale_date(sale_day: Column) -> Column:
    """Calendar date of a sale day's text up to its first space; null if it is no real date."""
    return utc_date(parse_sale_time(F.concat(F.substring_index(sale_day, " ", 1), F.lit(" 0:0:0.0"))))


def dated(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sale_date", sale_date(F.col("sale_day"))).where("sale_date IS NOT NULL")


def with_card(sales: DataFrame) -> DataFrame:
    """Dated sales to members; those without a card are left out."""
    return dated(sales).where(F.col("member_no") != F.lit(NO_CARD))


def member_measures(sales: DataFrame) -> DataFrame:
    """Last sale date, number of sales and exact amount per member."""
    return with_card(sales).groupBy("member_no").agg(
        F.max("sale_date").alias("last_date"), F.count(F.lit(1)).alias("frequency"), exact_total(F.col("amount")).alias("monetary"))


def scored(members: DataFrame, measure: str, n: int) -> Column:
    """1 to 5 by how many of the ``n`` members are below in ``measure``: equal values score alike.

    A score is reached by the values above one certain member in the order of the
    measure, so four values tell all scores, and no task has to see all members.
    """
    places = [-(-level * n // LEVELS) - 1 for level in range(1, LEVELS)]
    ordered = numbered(members.select(measure), [F.col(measure)])
    limits = {r.number: r[measure] for r in ordered.where(F.col("number").isin(places)).collect()}  # four rows at most
    return sum(((F.col(measure) > F.lit(limits[place])).cast("int") for place in places if place in limits), F.lit(1))


def rfm_scores(members: DataFrame) -> DataFrame:
    """Stored :func:`member_measures` with scores for recency, frequency and amount."""
    latest, n = members.agg(F.max("last_date"), F.count(F.lit(1))).first()
    scores = {name: scored(members, measure, n) for name, measure in
              (("r_score", "last_date"), ("f_score", "frequency"), ("m_score", "monetary"))}
    return members.select("member_no", F.date_diff(F.lit(latest).cast("date"), "last_date").alias("recency_days"), "frequency", "monetary",
                          *[score.alias(name) for name, score in scores.items()])


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Members by the month of their first sale, and how many of them bought in each month since."""
    months = with_card(sales).select("member_no", F.trunc("sale_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("member_no"))  # a member has one row for each month
    since = F.months_between("month", "cohort_month").cast("int")
    active = (months.withColumn("cohort_month", first)
              .groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_members")))
    # All members of a cohort bought in its first month.
    members = F.max(F.when(F.col("months_since") == 0, F.col("active_members"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_members", members)
            .withColumn("retention", F.col("active_members") / F.col("cohort_members")))
