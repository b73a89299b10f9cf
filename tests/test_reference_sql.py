"""Each query that has reference SQL beside its code must return the same rows."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

import storeline.plans as plans_pkg
from storeline.plans import documents, network, sales, wlan

from .helpers import plain_rows, rows_of

SQL_DIR = Path(plans_pkg.__file__).resolve().parent

QUERIES = {
    "daily_sales_stats": (sales.daily_sales_stats, ["packed_sales"]),
    "ap_site_status": (wlan.ap_site_status, ["ap_walk", "ap_sites"]),
    "sales_cells_to_documents": (documents.sales_cells_to_documents, ["sale_cells"]),
    "switch_config_backup_report": (network.switch_config_backup_report, ["host_lines", "backup_attempts"]),
    "guest_whitelist_auth_report": (network.guest_whitelist_auth_report, ["guest_whitelist", "auth_responses"]),
    "sales_project": (sales.sales_project, ["packed_sales"]),
    "sales_quarantine": (sales.sales_quarantine, ["packed_sales"]),
    "host_inventory_check": (network.host_inventory_check, ["host_lines"]),
    "backup_attempt_outcomes": (network.backup_attempt_outcomes, ["host_lines", "backup_attempts"]),
    "address_list_counts": (network.address_list_counts, ["ip_lines"]),
    "switch_serial_report": (network.switch_serial_report, ["switch_transcripts"]),
    "ap_offline_episodes": (wlan.ap_offline_episodes, ["ap_walk"]),
    "ap_availability_by_ap": (wlan.ap_availability_by_ap, ["ap_walk"]),
    "poll_integrity_check": (wlan.poll_integrity_check, ["ap_walk", "ap_sites"]),
    "wide_table_listing": (documents.wide_table_listing, ["sale_cells"]),
    "cell_qualifier_profile": (documents.cell_qualifier_profile, ["sale_cells"]),
    "member_card_table": (documents.member_card_table, ["sale_cells"]),
    "daily_sales_stats_from_cells": (documents.daily_sales_stats_from_cells, ["sale_cells"]),
    "backup_host_history": (network.backup_host_history, ["host_lines", "backup_attempts"]),
    "latest_serial_per_address": (network.latest_serial_per_address, ["ip_lines", "switch_transcripts"]),
    "doc_daily_totals": (documents.doc_daily_totals, ["sale_cells"]),
    "card_store_daily_totals": (documents.card_store_daily_totals, ["sale_cells"]),
    "online_channel_daily_totals": (documents.online_channel_daily_totals, ["sale_cells"]),
    "daily_rollup_refresh": (documents.daily_rollup_refresh, ["sale_cells"]),
    "doc_store_counts": (documents.doc_store_counts, ["sale_cells"]),
    "cross_store_sales": (documents.cross_store_sales, ["sale_cells"]),
    "online_share_daily": (documents.online_share_daily, ["sale_cells"]),
    "document_purge_where": (documents.document_purge_where, ["sale_cells"]),
    "daily_store_sales_stats": (sales.daily_store_sales_stats, ["packed_sales"]),
    "member_sales_summary": (sales.member_sales_summary, ["packed_sales"]),
    "wide_table_row_count": (sales.wide_table_row_count, ["packed_sales"]),
    "packed_row_versions": (sales.packed_row_versions, ["packed_sales"]),
    "guest_whitelist_duplicates": (network.guest_whitelist_duplicates, ["guest_whitelist"]),
    "guest_auth_run_summary": (network.guest_auth_run_summary, ["guest_whitelist", "auth_responses"]),
    "guest_access_history": (network.guest_access_history, ["guest_whitelist", "auth_responses"]),
    "hosts_never_backed_up": (network.hosts_never_backed_up, ["host_lines", "backup_attempts"]),
    "inventory_address_conflicts": (network.inventory_address_conflicts, ["host_lines"]),
    "backup_manifest": (network.backup_manifest, ["host_lines", "backup_attempts"]),
    "sales_project_strict": (sales.sales_project_strict, ["packed_sales"]),
    "sales_project_positional": (sales.sales_project_positional, ["packed_sales"]),
    "sales_project_ragged": (sales.sales_project_ragged, ["packed_sales"]),
    "late_sales_report": (sales.late_sales_report, ["packed_sales"]),
    "packed_cells_decode": (sales.packed_cells_decode, ["packed_sales"]),
    "ap_status_rows": (wlan.ap_status_rows, ["ap_walk", "ap_sites"]),
    "site_daily_availability": (wlan.site_daily_availability, ["ap_walk", "ap_sites"]),
    "device_inventory_scan": (network.device_inventory_scan, ["device_payloads"]),
    "ap_restart_targets": (network.ap_restart_targets, ["device_payloads"]),
    "device_reboot_history": (network.device_reboot_history, ["device_payloads"]),
    "latest_device_inventory": (network.latest_device_inventory, ["device_payloads"]),
}


def reference_rows(data_dir: str, name: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in tables:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    if not (SQL_DIR / f"{name}.sql").exists():
        pytest.skip("no reference SQL")
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} not present")
    job, tables = QUERIES[name]
    assert rows_of(job(spark, data_dir)) == plain_rows(reference_rows(data_dir, name, tables))
