"""How the figures of each sale day changed as late sales and corrections were written.

A delivery of a sale holds from the date it was written until a newer one of the
same row key replaces it.  So every delivery adds a sale on one date and takes it
back on a later one, and running sums of these changes give the figures as of any
date, without counting all sales anew for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.text import amount_digits, digits_total, millis_to_timestamp, utc_date
from storeline.operators import packed as P

FIGURES = ["txn_count", "total_amount", "member_count"]


def dated_versions(packed: DataFrame) -> DataFrame:
    """The newest version of every row key on each date on which one was written (``known_on``, null if unknown).

    ``version`` orders them; ``usable`` tells whether the version is a sale.
    """
    sale = P.sales_payload()
    return newest(P.parse_records(packed).select(
        "row_key", utc_date(millis_to_timestamp(F.col("version_ts"))).alias("known_on"),
        F.struct("version_ts", "version_hash").alias("version"), F.col("reason").isNull().alias("usable"),
        *[sale[name].alias(name) for name in ("sale_day", "member_no", "amount")]))


def newest(versions: DataFrame) -> DataFrame:
    """Of the versions of a row key that were written on the same date, the newest."""
    key = ["row_key", "known_on"]
    rest = F.struct(*[name for name in versions.columns if name not in key])
    return versions.groupBy(*key).agg(F.max_by(rest, "version").alias("v")).select(*key, "v.*")


def _running(value: Column, *key: str) -> Column:
    return F.sum(value).over(Window.partitionBy(*key).orderBy(F.col("known_on").asc_nulls_first())
                             .rowsBetween(Window.unboundedPreceding, 0))


def _changes(versions: DataFrame) -> DataFrame:
    """Each sale with ``n`` 1 on the date it became known, and -1 on the date it was replaced."""
    later = Window.partitionBy("row_key").orderBy("version")
    until = F.lead(F.struct("known_on")).over(later)  # a struct, so that no later version differs from one without a date
    spans = versions.withColumn("until", until).where("usable")
    changes = F.array(F.struct("known_on", F.lit(1).alias("n")), F.struct(F.col("until.known_on"), F.lit(-1).alias("n")))
    return (spans.select("sale_day", "member_no", "amount",
                         F.explode(F.when(F.col("until").isNull(), F.slice(changes, 1, 1)).otherwise(changes)).alias("c"))
            .select("sale_day", "member_no", "amount", "c.*"))


def daily_revisions(versions: DataFrame) -> DataFrame:
    """Figures of each sale day on every date that changed them, from :func:`dated_versions`.

    The windows hold one row for each date: of a member on a sale day, then of a sale day.
    """
    whole, fraction = amount_digits(F.col("amount"))
    whole = whole.try_cast("decimal(28,0)")  # leaves room for the sums; longer amounts are summed as doubles
    none = whole.isNull()
    added = {"sales": F.lit(1), "wholes": F.when(none, 0).otherwise(whole), "fractions": F.when(none | fraction.isNull(), 0).otherwise(fraction),
             "doubles": F.when(none, F.col("amount").cast("double")).otherwise(0.0)}
    sums = {name: F.when(F.col("n") > 0, value).otherwise(-value) for name, value in added.items()}
    by_member = (_changes(versions).select("sale_day", "member_no", "known_on", *[value.alias(name) for name, value in sums.items()])
                 .groupBy("sale_day", "member_no", "known_on").agg(*[F.sum(name).alias(name) for name in sums]))
    held = _running(F.col("sales"), "sale_day", "member_no")
    joined = by_member.withColumn("members", (held > 0).cast("int") - (held - F.col("sales") > 0).cast("int"))
    by_day = joined.groupBy("sale_day", "known_on").agg(*[F.sum(name).alias(name) for name in [*sums, "members"]])
    total = {name: _running(F.col(name), "sale_day") for name in [*sums, "members"]}
    figures = by_day.select(
        "sale_day", "known_on", total["sales"].alias("txn_count"),
        (digits_total(total["wholes"], total["fractions"]) + total["doubles"]).alias("total_amount"),
        total["members"].alias("member_count"))
    before = F.lag(F.struct(*FIGURES)).over(Window.partitionBy("sale_day").orderBy(F.col("known_on").asc_nulls_first()))
    return (figures.withColumn("before", before).where(~F.struct(*FIGURES).eqNullSafe(F.col("before"))).drop("before"))
