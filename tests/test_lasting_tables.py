"""Stored tables outlive a run: a later one finds, replaces or extends them."""

from __future__ import annotations

import datetime
import os

import pytest

from storeline.__main__ import available_jobs, main
from storeline.operators import sales as S
from storeline.plans import documents, network, sales
from storeline.sources import store
from storeline.sources.tables import SCHEMAS
from storeline.streaming import jobs

from .helpers import rows_of


@pytest.mark.parametrize("job", [sales.daily_sales_stats, documents.sales_cells_to_documents, documents.daily_rollup_refresh,
                                 documents.member_card_table, documents.wide_table_export])
def test_a_second_run_replaces_the_table(spark, sf001, sf0001, scratch, job):
    target = f"{scratch}/table"
    first = rows_of(job(spark, sf001, target=target))
    second = rows_of(job(spark, sf0001, target=target))
    assert first != second
    stored = store.read_current(spark, target)
    assert (stored.count() if "state" not in stored.columns else stored.where("state = 'ok'").count()) == len(second)


@pytest.mark.parametrize("job", [documents.document_append, network.switch_config_backup_report, network.backup_attempt_outcomes])
def test_a_repeated_run_appends_nothing_twice(spark, sf0001, scratch, job):
    target = f"{scratch}/table"
    first = rows_of(job(spark, sf0001, target=target))
    assert first and rows_of(job(spark, sf0001, target=target)) == first


def test_reports_read_an_existing_collection_without_the_dump(spark, sf0001, scratch):
    target = f"{scratch}/documents"
    documents.sales_cells_to_documents(spark, sf0001, target=target)
    for report in (documents.doc_daily_totals, documents.doc_store_counts, documents.cross_store_sales,
                   documents.online_channel_daily_totals, documents.daily_rollup_refresh, documents.monthly_store_report):
        assert rows_of(report(spark, "/no/such/folder", collection=target)) == rows_of(report(spark, sf0001))


def test_a_stream_job_goes_on_from_its_state(spark, sf0001, scratch):
    state = f"{scratch}/state"
    first = rows_of(jobs.ap_status_stream(spark, sf0001, state=state))
    parts = store.committed_parts(spark, f"{state}/walk", "a-")
    assert rows_of(jobs.ap_status_stream(spark, sf0001, state=state)) == first
    assert store.committed_parts(spark, f"{state}/walk", "a-") == parts


def test_command_line_names_unknown_options(capsys):
    assert "ap_change_alerts" in available_jobs()
    with pytest.raises(SystemExit):
        main(["doc_store_counts", os.curdir, "--target", "x"])
    assert "does not take target" in capsys.readouterr().err


def test_every_batch_of_cells_counts(spark, scratch):
    at = datetime.datetime(2025, 1, 1)

    def batch(key, amount):
        values = {"cdmselldate": "2025-01-01 10:00:00.0", "cdmxfje": amount}
        return spark.createDataFrame([("sellday", key, "info", q, v, at, k) for k, (q, v) in enumerate(values.items())], SCHEMAS["sale_cells"])

    for key, amount in (("a", "1"), ("b", "2"), ("b", "2"), ("c", "3")):
        jobs.merge_cell_batch(spark, scratch, batch(key, amount))
    assert {(r.row_key, r.amount) for r in jobs.stored_documents(spark, scratch).collect()} == {("a", 1.0), ("b", 2.0), ("c", 3.0)}


def test_few_members_are_counted_exactly(spark):
    rows = [("d", "", "1", "1"), ("d", "x", "1", "1"), ("d", "", "1", "1"), ("e", "x", "1", "1")]
    got = S.approx_daily_members(spark.createDataFrame(rows, "sale_day string, member_no string, amount string, spend_store string"))
    assert {r.sale_day: r.approx_members for r in got.collect()} == {"d": 2, "e": 1}


def test_analysts_can_query_the_sales_view(spark, sf0001):
    total = sales.sales_sql_view(spark, sf0001, query="SELECT count(*) AS n, count(DISTINCT row_key) AS keys FROM sales").first()
    assert total.n == total["keys"] == sales.sales_project(spark, sf0001).count()
