"""Physical plan shapes: no Python in the plans, narrow shuffles, filters in the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storeline.operators import packed as P
from storeline.operators import sales as S
from storeline.operators import wlan as W
from storeline.plans import documents, network, sales, wlan
from storeline.sources.tables import SCHEMAS, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    sales.late_sales_report, sales.sales_project_ragged, sales.packed_row_versions,
    sales.wide_table_row_count, documents.card_store_daily_totals, documents.cross_store_sales,
    documents.cell_qualifier_profile, wlan.ap_site_status, wlan.ap_status_alerts, wlan.ap_offline_episodes,
    wlan.ap_flapping_report, network.switch_config_backup_report, network.guest_whitelist_auth_report,
    network.latest_device_inventory, network.latest_serial_per_address, network.backup_failure_streaks,
])
def test_no_python_evaluation(spark, sf0001, job):
    plan = physical(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_flagship_ingest_shuffles_once_by_row_key_and_joins_nothing(spark, sf0001):
    versions = P.sale_versions(read_table(spark, sf0001, "packed_sales"))
    plan = physical(versions)
    hashed = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(hashed) == 1 and "row_key" in hashed[0]
    assert "Join" not in plan
    stats = physical(S.daily_stats(versions.where(F.col("reason").isNull())))
    assert "Join" not in stats


def test_filters_reach_the_parquet_scan(spark, sf0001):
    cells = read_table(spark, sf0001, "sale_cells").where(F.col("table_name") == "cardinfo").select("row_key")
    plan = physical(cells)
    assert "PushedFilters: [IsNotNull(table_name), EqualTo(table_name,cardinfo)]" in plan
    assert "ReadSchema: struct<table_name:string,row_key:string>" in plan


def test_stored_typed_sales_prune_quarantine_folder(spark, sf0001):
    typed = sales.typed_sales(spark, sf0001).where(F.col("spend_store") == "1001")
    plan = physical(typed)
    assert "PartitionFilters: [isnotnull(state" in plan
    assert "EqualTo(spend_store,1001)" in plan


def test_site_status_can_broadcast_the_names_but_not_the_positions(spark):
    walk = spark.createDataFrame([], SCHEMAS["ap_walk"])
    plan = physical(W.site_status(walk, spark.createDataFrame([], SCHEMAS["ap_sites"])))
    joins = [line for line in plan.split("\n") if "Join [ap_name" in line]
    assert joins and all("LeftOuter" in line and "BuildLeft" not in line for line in joins)


def test_poll_integrity_works_out_positions_once_and_narrow(spark):
    walk = spark.createDataFrame([], SCHEMAS["ap_walk"])
    plan = physical(W.poll_integrity(walk, spark.createDataFrame([], SCHEMAS["ap_sites"])))
    pivots = [line for line in plan.split("\n") if "partial_max(CASE WHEN" in line]
    assert len(pivots) == 1 and "controller" not in pivots[0] and "polled_at" not in pivots[0]


def test_site_assignment_is_an_equi_join(spark, sf0001):
    plan = physical(W.ap_status_rows(read_table(spark, sf0001, "ap_walk"), read_table(spark, sf0001, "ap_sites")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [wlan.ap_site_status, wlan.ap_status_alerts, network.guest_whitelist_auth_report])
def test_output_grids_need_no_cross_join(spark, sf0001, job):
    plan = physical(job(spark, sf0001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
