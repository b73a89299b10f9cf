"""Relations between reports over the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeline.operators import wlan as W
from storeline.plans import documents, sales, wlan
from storeline.sources.exports import address_list, scan_packed_rows
from storeline.sources.tables import read_table, table_path
from storeline.operators import inventory as INV

from .helpers import rows_of


def test_approximate_members_within_bounds(spark, sf001):
    exact = {r["sale_day"]: r for r in sales.daily_sales_stats(spark, sf001).collect()}
    approx = sales.approx_daily_members(spark, sf001).collect()
    assert len(approx) == len(exact)
    for row in approx:
        truth = exact[row["sale_day"]]
        assert row["txn_count"] == truth["txn_count"]
        if truth["member_count"] < 10:
            assert row["approx_members"] == truth["member_count"]
        else:
            assert abs(row["approx_members"] - truth["member_count"]) <= 0.05 * truth["member_count"]


def test_store_totals_add_up_to_daily_totals(spark, sf001):
    per_store = (sales.daily_store_sales_stats(spark, sf001).groupBy("sale_day")
                 .agg(F.sum("txn_count").alias("t"), F.round(F.sum("total_amount"), 6).alias("a")))
    daily = sales.daily_sales_stats(spark, sf001).select("sale_day", "txn_count", F.round("total_amount", 6))
    assert rows_of(per_store) == rows_of(daily)


def test_quarantine_and_sales_cover_all_row_keys(spark, sf001):
    project = {r["row_key"] for r in sales.sales_project(spark, sf001).select("row_key").collect()}
    quarantined = {r["row_key"] for r in sales.sales_quarantine(spark, sf001).select("row_key").collect()}
    assert not project & quarantined
    assert len(project | quarantined) == sales.wide_table_row_count(spark, sf001).collect()[0]["row_count"]


def test_card_store_totals_add_up_to_day_totals(spark, sf001):
    per_store = (documents.card_store_daily_totals(spark, sf001).groupBy("year", "month", "day")
                 .agg(F.sum("txn_count").alias("t")))
    assert rows_of(per_store) == rows_of(documents.doc_daily_totals(spark, sf001).drop("total_amount"))


def test_alerts_repeat_site_status(spark, sf001):
    status = {(r["poll_id"], r["site"]): r for r in wlan.ap_site_status(spark, sf001).collect()}
    alerts = wlan.ap_status_alerts(spark, sf001).collect()
    assert alerts
    for alert in alerts:
        lines = alert["content"].split("\n")
        assert len(lines) == 1 + len(alert["sites"])
        for site, line in zip(alert["sites"], lines[1:]):
            row = status[(alert["poll_id"], site)]
            assert line == (f"{site}: online {row['online']}, offline {row['offline']}, "
                            f"offline APs: {row['offline_aps']}")


def test_results_survive_repartitioning(spark, sf001):
    walk = read_table(spark, sf001, "ap_walk")
    sites = read_table(spark, sf001, "ap_sites")
    assert rows_of(W.site_status(walk.repartition(7), sites)) == rows_of(W.site_status(walk, sites))


def test_export_readers(spark, sf001):
    packed = scan_packed_rows(spark, table_path(sf001, "packed_sales"))
    assert packed.columns == ["row_key", "cells"]
    lines = address_list(spark, "core", [" 10.0.0.1\r", "", "10.0.0.1"])
    counts = INV.list_counts(lines).collect()[0]
    assert (counts["device_count"], counts["distinct_addresses"], counts["repeated_lines"]) == (2, 1, 1)


def test_backup_summary_independent_of_chunking(spark, sf001):
    hosts = INV.parse_host_lines(read_table(spark, sf001, "host_lines"))
    attempts = read_table(spark, sf001, "backup_attempts")
    assert rows_of(INV.run_summary(hosts, attempts, chunk_lines=3)) == rows_of(
        INV.run_summary(hosts, attempts, chunk_lines=1_000_000))
