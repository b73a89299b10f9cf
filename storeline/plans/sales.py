"""Jobs over the packed sales export.

Every job reads ``packed_sales`` with its declared schema from ``data_dir``,
keeps the newest delivery of each row key, projects it to a typed sale and
aggregates.  Jobs that store results write them under the session's shared
working folder (``spark.checkpoint.dir``) and return the stored table.
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.text import AMOUNT_TYPE, millis_to_timestamp
from storeline.operators import forecast, members, returns, revisions, sharing
from storeline.operators import packed as P
from storeline.operators import sales as S
from storeline.session import run_dir, table_dir
from storeline.sources import store
from storeline.sources.tables import read_table

log = logging.getLogger(__name__)

SALES_COLUMNS = ["row_key", "sale_day", "member_no", "amount", "spend_store"]


def store_sale_versions(spark: SparkSession, data_dir: str, root: str, strict: bool = False) -> str:
    """Write the typed sales table and its quarantine in one pass.

    The newest delivery of every row key is written once, split by ``state``:
    ``state=ok`` is the typed sales table, ``state=quarantined`` the quarantined
    records with their reason and raw cells.  Later jobs read the narrow typed
    table instead of parsing the export again.
    """
    versions = (P.sale_versions(read_table(spark, data_dir, "packed_sales"), strict)
                .withColumn("state", row_state()))
    return store.replace(versions, root, partition_by=["state"])


def row_state() -> Column:
    """Partition value of a projected row: ``ok`` or ``quarantined``."""
    return F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantined"))


# Layout of a stored sales version (``state`` is the partition column).
STORED_SCHEMA = ("row_key string, sale_day string, member_no string, amount string, "
                 "spend_store string, reason string, bad_cells string, state string")


def _read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def _typed(spark: SparkSession, path: str) -> DataFrame:
    return _read_stored(spark, path).where(F.col("state") == "ok")


def typed_sales(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Stored typed sales (amount as text, exact) of a fresh ingestion run."""
    path = store_sale_versions(spark, data_dir, f"{run_dir(spark, 'sales')}/sales", strict)
    return _typed(spark, path).select(*SALES_COLUMNS)


def _as_output(sales: DataFrame) -> DataFrame:
    return sales.select("row_key", "sale_day", "member_no",
                        F.col("amount").cast("double").alias("amount"), "spend_store")


def sales_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales table: one row per usable sale, written for later jobs."""
    return _as_output(typed_sales(spark, data_dir))


def sales_project_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales where a sale lacking any of the four wanted cells is all defaults."""
    return _as_output(typed_sales(spark, data_dir, strict=True))


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest deliveries that cannot be projected, with the reason, as stored."""
    path = store_sale_versions(spark, data_dir, f"{run_dir(spark, 'sales')}/sales")
    return (_read_stored(spark, path).where(F.col("state") == "quarantined")
            .select("row_key", "reason", F.col("bad_cells").alias("cells")))


def daily_sales_stats(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Flagship: transactions, amount and distinct members per sale day.

    Steps: ingest the export into the typed table and quarantine, aggregate
    the typed table with one grouped aggregate, replace the daily statistics
    table at ``target`` (by default a lasting one in the shared folder), then
    preview its first day.
    """
    sales_path = store_sale_versions(spark, data_dir, f"{run_dir(spark, 'daily_sales_stats')}/sales")
    stats = S.daily_stats(_typed(spark, sales_path))
    stored = spark.read.schema(stats.schema).parquet(store.replace(stats, table_dir(spark, "daily_sales_stats", target)))
    preview = S.first_row(stored, "sale_day").collect()
    log.info("daily statistics stored; first day: %s", preview[0] if preview else None)
    return stored


def daily_store_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per sale day and store of sale."""
    return S.daily_store_stats(usable_sales(spark, data_dir))


def member_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, amount and first and last sale day per member card."""
    return S.member_summary(usable_sales(spark, data_dir))


def member_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member card: distinct sale dates, first and last date, longest gap between visits."""
    return S.member_visit_gaps(usable_sales(spark, data_dir))


def store_daily_member_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale day and store: members, and members who also bought at another store that day."""
    return S.store_member_overlap(usable_sales(spark, data_dir))


def approx_daily_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct members per sale day (HyperLogLog++), exact transactions."""
    return S.approx_daily_members(usable_sales(spark, data_dir))


def sales_sql_view(spark: SparkSession, data_dir: str, view: str = "sales",
                   query: str | None = None) -> DataFrame:
    """Register the typed sales as a temporary SQL view and run ``query`` over it."""
    _as_output(usable_sales(spark, data_dir)).createOrReplaceTempView(view)
    return spark.sql(query or f"SELECT row_key, sale_day, member_no, amount, spend_store FROM {view}")


def usable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales (amount as text, exact) straight from the export, for jobs that read them once."""
    return P.sale_versions(read_table(spark, data_dir, "packed_sales")).where("reason IS NULL").select(*SALES_COLUMNS)


def _kept(df: DataFrame, job: str) -> DataFrame:
    """A small table that a job reads several times, written once."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(store.replace(df, run_dir(spark, job)))


def member_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each member bought."""
    return members.rfm_scores(_kept(members.member_measures(usable_sales(spark, data_dir)), "member_measures"))


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the members who first bought in a month, how many bought again in each later month."""
    return members.cohort_retention(usable_sales(spark, data_dir))


def store_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's daily amount for the next 14 days, and a backtest over the last 14."""
    return forecast.store_forecast(_kept(forecast.daily_amounts(usable_sales(spark, data_dir)), "daily_amounts"))


def member_return_forecast(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """How likely each member is to buy again within 28 days, as of the last known day and of 28 days before.

    Trained models are stored in the folder ``models`` (by default a new one).
    One that lies there and rests on no later sales than a forecast is used for it.
    """
    visits = _kept(returns.visits(usable_sales(spark, data_dir)), "visits")
    return returns.return_forecast(visits, models or f"{run_dir(spark, 'member_return')}/models")


def daily_sales_revisions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """How late sales and corrections changed each day's figures after they were first reported.

    The table at ``target`` (by default a new one) keeps the versions of all sales
    that it was ever given, so a later run extends the history, also where its
    export no longer holds the earlier deliveries.
    """
    root = target or f"{run_dir(spark, 'daily_sales_revisions')}/table"
    versions = revisions.dated_versions(read_table(spark, data_dir, "packed_sales"))
    store.append_new(versions, f"{root}/versions", ["row_key", "version"])
    known = revisions.newest(store.read_appended(spark, f"{root}/versions", versions.schema))
    history = revisions.daily_revisions(known)
    return spark.read.schema(history.schema).parquet(store.replace(history, root))


def shareable_sales_export(spark: SparkSession, data_dir: str, secret: str | None = None, target: str | None = None) -> DataFrame:
    """Replace the export at ``target`` (by default a lasting one) by a copy of the sales without personal data.

    The same ``secret`` gives the same pseudonyms in every run.  Without one, a new
    secret is made up and forgotten, so the copy can be linked to no other.
    """
    if secret == "":
        raise ValueError("an empty secret protects no card number")
    parsed = P.parse_records(read_table(spark, data_dir, "packed_sales"))
    payload = {"cells": sharing.without_personal_data(secret or secrets.token_hex(32)), "reason": F.col("reason")}
    shared = P.latest_versions(parsed, payload).where("reason IS NULL").select("row_key", "cells")
    return spark.read.schema(shared.schema).parquet(store.replace(shared, table_dir(spark, "shareable_sales", target)))


def late_sales_report(spark: SparkSession, data_dir: str, lag_hours: float = 24.0) -> DataFrame:
    """Sales whose newest cell was written more than ``lag_hours`` after the sale."""
    parsed = P.parse_records(read_table(spark, data_dir, "packed_sales"))
    versions = P.latest_versions(parsed, P.sale_written_payload())
    delay = (F.unix_micros("written_at") - F.unix_micros("sold_at")) / F.lit(3_600_000_000.0)
    return (versions
            .where(F.col("reason").isNull() & F.col("sold_at").isNotNull())
            .select("row_key", "sold_at", "written_at", delay.alias("delay_hours"))
            .where(F.col("delay_hours") > F.lit(lag_hours)))


def sales_project_ragged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wanted values of each usable sale in line order, without defaults."""
    parsed = P.parse_records(read_table(spark, data_dir, "packed_sales"))
    return (P.latest_versions(parsed, P.ragged_payload())
            .where(F.col("reason").isNull()).select("row_key", "vals"))


def sales_project_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, member, amount and store from line positions 12, 10, 19 and 20.

    Rows that are too short or unparseable are written to a report folder
    instead of failing the job; the returned table holds the usable rows.
    """
    parsed = P.parse_records(read_table(spark, data_dir, "packed_sales"))
    versions = (P.latest_versions(parsed, P.positional_payload())
                .withColumn("state", row_state()))
    path = store.replace(versions, f"{run_dir(spark, 'sales_positional')}/rows", partition_by=["state"])
    return (_typed(spark, path)
            .select("row_key", "sale_day", "member_no",
                    F.col("amount").cast(AMOUNT_TYPE).cast("double").alias("amount"), "spend_store"))


def packed_cells_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long cell table of the newest delivery of every row key, written once."""
    parsed = P.parse_records(read_table(spark, data_dir, "packed_sales"))
    versions = P.latest_versions(parsed, P.decoded_payload())
    cells = (versions
             .select("row_key", F.explode("cells_arr").alias("c"))
             .where(F.col("c.is_object") & F.col("c.qualifier").isNotNull())
             .select("row_key", F.col("c.pos").alias("pos"), F.col("c.family").alias("family"),
                     F.col("c.qualifier").alias("qualifier"), F.col("c.value").alias("value"),
                     millis_to_timestamp(F.col("c.timestamp").try_cast("bigint")).alias("cell_ts")))
    path = store.replace(cells, f"{run_dir(spark, 'packed_cells')}/cells")
    return spark.read.parquet(path)


def packed_row_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys delivered more than once: deliveries, distinct versions, cell time range.

    Only the row keys are shuffled to find repeats; the full texts of repeated
    keys alone are then compared exactly.
    """
    packed = read_table(spark, data_dir, "packed_sales")
    repeated = (packed.groupBy("row_key").count()
                .where(F.col("count") >= 2).select("row_key"))
    parsed = P.parse_records(packed.join(repeated, "row_key", "left_semi"))
    ts = F.transform(F.col("cells_ok"), lambda o: o["timestamp"].try_cast("bigint"))
    return (parsed
            .select("row_key", "cells", F.array_min(ts).alias("lo"), F.array_max(ts).alias("hi"))
            .groupBy("row_key")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("cells").alias("distinct_versions"),
                 millis_to_timestamp(F.min("lo")).alias("first_ts"),
                 millis_to_timestamp(F.max("hi")).alias("last_ts")))


def wide_table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct row keys, export records and non-empty cell lines of the export."""
    packed = read_table(spark, data_dir, "packed_sales")
    lines = F.size(F.filter(F.split("cells", "\n", -1), lambda l: F.length(l) > 0))
    return packed.agg(F.count_distinct("row_key").alias("row_count"),
                      F.count(F.lit(1)).alias("export_records"),
                      F.coalesce(F.sum(lines), F.lit(0)).cast("bigint").alias("cell_lines"))
