"""Reports over stored or typed sales: reference SQL, laws and odd values."""

from __future__ import annotations

import datetime
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from storeline.operators import assets, forecast, members
from storeline.operators import packed as P
from storeline.operators import sales as S
from storeline.plans import documents, network, sales
from storeline.sources.tables import SCHEMAS, read_table

from .helpers import rows_of

# The views, from the SQL of other jobs, that each report's SQL reads.
REPORTS = {
    "member_rfm_scores": (sales.member_rfm_scores, ["sales_project"]),
    "member_cohort_retention": (sales.member_cohort_retention, ["sales_project"]),
    "switch_serial_inventory": (network.switch_serial_inventory, []),
    "member_card_activity": (documents.member_card_activity, ["member_card_table", "sales_cells_to_documents"]),
    "monthly_store_report": (documents.monthly_store_report, ["sales_cells_to_documents"]),
    "daily_summary_reconciliation": (documents.daily_summary_reconciliation, ["daily_sales_stats", "daily_rollup_refresh"]),
}


def sales_rows(spark, rows):
    return spark.createDataFrame(rows, "sale_day string, member_no string, amount string, spend_store string")


def test_equal_members_score_alike_whatever_their_number(spark):
    for n in (1, 2, 4, 5, 11):
        rows = [("2025-1-2 9", str(k), "5", "1") for k in range(1, n + 1)]
        got = members.rfm_scores(members.member_measures(sales_rows(spark, rows + [("2025-02-30", "1", "9", "1"), ("0", "2", "9", "1")])))
        assert {tuple(r)[1:] for r in got.collect()} == {(0, 1, 5.0, 1, 1, 1)}
    assert members.rfm_scores(members.member_measures(sales_rows(spark, []))).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_fortnight_before(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = sales.store_sales_forecast(spark, data_dir).collect()
    sold = {(r.spend_store, r.sale_date): r.amount for r in forecast.daily_amounts(sales.usable_sales(spark, data_dir)).collect()}
    last = max(day for _, day in sold)
    assert len(rows) == 28 * len({store for store, _ in sold}) == len({(r.spend_store, r.sale_date) for r in rows})
    known = [r for r in rows if r.sale_date <= last]
    assert all(r.actual_amount == sold.get((r.spend_store, r.sale_date), 0.0) for r in known)
    assert all(r.actual_amount is None for r in rows if r.sale_date > last)
    naive = sum((sold.get((r.spend_store, r.sale_date - datetime.timedelta(days=14)), 0.0) - r.actual_amount) ** 2 for r in known)
    assert sum((r.forecast_amount - r.actual_amount) ** 2 for r in known) <= naive


def test_export_of_the_dump_gives_the_same_statistics(spark, sf001, scratch):
    packed = documents.wide_table_export(spark, sf001, target=f"{scratch}/packed")
    assert rows_of(S.daily_stats(P.sale_versions(packed).where("reason IS NULL"))) == rows_of(
        documents.daily_sales_stats_from_cells(spark, sf001))


def test_exported_cells_are_exact_json(spark, scratch):
    at = datetime.datetime(2025, 1, 1, 0, 0, 0, 1999)
    value = 'a"\\/\b\f\n\r\t\x01\x1f\x7f é漢🙂\u2028'
    rows = [("sellday", "k", "info", "q", value, at, 1), ("sellday", "k", "info", "", "", at, 0),
            ("sellday", "k", "info", "q", value, at, 1), ("sellday", "k", "meta", "q", "x", at, 2), ("cardinfo", "k", "info", "q", "x", at, 3)]
    spark.createDataFrame(rows, SCHEMAS["sale_cells"]).write.json(f"{scratch}/dump")
    (got,) = documents.wide_table_export(spark, scratch, target=f"{scratch}/t", fmt="json", path=f"{scratch}/dump").collect()
    first, second = got.cells.split("\n")
    assert first == '{"row":"k","family":"info","qualifier":"","timestamp":"1735689600001","type":"Put","value":""}'
    assert '"value":"a\\"\\\\/\\b\\f\\n\\r\\t\\u0001\\u001F\x7f é漢🙂\u2028"' in second
    assert json.loads(second)["value"] == value


def test_stacked_switches_are_split_into_units(spark):
    at = datetime.datetime(2025, 4, 1)
    text = ("show\r\nDEVICE_SERIAL_NUMBER : S0\r\n Slot 1: \r\nSlot 2:\r\nDEVICE_NAME: M:2\r\nDEVICE_SERIAL_NUMBER :\r\n"
            "\tDEVICE_SERIAL_NUMBER\t:\tS2 \r\nDEVICE_SERIAL_NUMBER: S3\r\nSlot 3: up\r\nSlot x:\r\nend")
    rows = [(1, "a", at, text), (2, "b", at, "Slot 9:\r\nDEVICE_SERIAL_NUMBER:S2"), (3, "c", at, "")]
    got = {r.serial: (r.ip, r.slot, r.model, r.captures, r.addresses)
           for r in assets.serial_register(spark.createDataFrame(rows, SCHEMAS["switch_transcripts"])).collect()}
    assert got == {"S0": ("a", None, None, 1, 1), "S2": ("b", "9", None, 2, 2)}
