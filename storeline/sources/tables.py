"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema skips schema inference, fails fast when an
export changes shape, and lets Catalyst prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Packed wide-column export: one record per row, one JSON cell per line.
    "packed_sales": "row_key string, cells string",
    # Cell-per-row dump of the wide-column tables.
    "sale_cells": ("table_name string, row_key string, family string, qualifier string, "
                   "value string, cell_ts timestamp, pos int"),
    # Captured controller walks: one row per returned value.
    "ap_walk": ("poll_id bigint, controller string, polled_at timestamp, metric string, "
                "pos bigint, value string"),
    "ap_sites": "site_order int, site string, match_prefix string, strip_text string",
    "alert_recipients": "recipient string, site string",
    "host_lines": "line_no bigint, list_name string, line string",
    "backup_attempts": ("run_id bigint, run_at timestamp, line_no bigint, "
                        "ping_output string, session_ok boolean"),
    "ip_lines": "line_no bigint, list_name string, line string",
    "switch_transcripts": "capture_id bigint, ip string, captured_at timestamp, transcript string",
    "device_payloads": "payload_id bigint, fetched_at timestamp, body string",
    "guest_whitelist": "line_no bigint, line string",
    "auth_responses": "run_id bigint, line_no bigint, responded_at timestamp, http_status int",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
