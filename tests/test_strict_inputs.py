"""Odd records that must neither be misread nor take others with them; all are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from storeline.functions.text import amount_ok, exact_total, parse_sale_time
from storeline.operators import controller, inventory, sales, wlan
from storeline.operators import packed as P

CELL = '{"family": "info", "qualifier": "cdmno", "timestamp": "1", "value": "M1"}'


@pytest.mark.parametrize("line, good", [
    (CELL, True), (f" {CELL}\r", True), (CELL + " junk", False), (CELL + CELL, False), (f"{CELL}, {CELL}", False),
    (CELL.replace('"', "'"), False), ("[1]", False), ("7", False), ("null", False), ("", False), (f"[{CELL}]", False)])
def test_a_line_is_one_json_object(spark, line, good):
    parsed = P.parse_records(spark.createDataFrame([("r", f"{CELL}\n{line}")], "row_key string, cells string"))
    assert parsed.select("bad_lines").first()[0] == (0 if good else 1)


def test_an_odd_device_leaves_the_others(spark):
    devices = [{"mac": "a", "vap_table": "text"}, None, {"mac": "b", "vap_table": [{"ap_mac": "m"}]}, {"mac": {"x": 1}}, 5]
    bodies = [json.dumps({"meta": "ok", "data": devices}), json.dumps({"data": []}) + " more", '{"data": [{"mac": "c"}']
    payloads = spark.createDataFrame([(k, dt.datetime(2025, 1, 1), body) for k, body in enumerate(bodies)],
                                     "payload_id long, fetched_at timestamp, body string")
    parsed = controller.parse_payloads(payloads)
    found = controller.devices(parsed).orderBy("device_pos").collect()
    assert [(r.payload_id, r.mac, r.first_ap_mac) for r in found[:3]] == [(0, "a", None), (0, None, None), (0, "b", "m")]
    assert len(found) == 5
    assert sorted(r.payload_id for r in controller.payload_quarantine(parsed).collect()) == [1, 2]


def test_sale_times_are_real_times(spark):
    texts = ["2025-01-02 10:20:59.0", "2025-01-02 10:20:60.0", "2025-01-02 10:20:59.0\n", "2025-02-30 10:20:59.0"]
    rows = spark.createDataFrame([(x,) for x in texts], "t string").select(parse_sale_time(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False, False]


def test_only_outer_letters_are_stripped_from_transcripts(spark):
    text = "bb0\r\n1\r\nweb\r\nlab\r\n"
    lines = inventory.transcript_lines(spark.createDataFrame([(1, "ip", None, text)],
                                                             "capture_id long, ip string, captured_at timestamp, transcript string"))
    assert lines.select("third_line", "fourth_line").first() == ("web", "lab")


def test_few_members_are_counted_exactly(spark):
    rows = spark.range(2000 * 9).select((F.col("id") % 2000).cast("string").alias("sale_day"),
                                        F.sha2(F.col("id").cast("string"), 256).alias("member_no"))
    assert sales.approx_daily_members(rows).where("approx_members <> 9").count() == 0


def test_rows_of_other_metrics_are_no_repeats(spark):
    at = dt.datetime(2025, 4, 1)
    rows = [(1, "c", at, metric, 0, "1") for metric in ("name", "status", "uptime", "uptime")]
    walk = spark.createDataFrame(rows, "poll_id long, controller string, polled_at timestamp, metric string, pos long, value string")
    sites = spark.createDataFrame([(0, "s", "x", "x")], "site_order int, site string, match_prefix string, strip_text string")
    assert wlan.poll_integrity(walk, sites).first().repeated_rows == 1


@pytest.mark.parametrize("amounts, total", [
    (["0.1", "0.2"], 0.3), (["123456789012345678901234567890", "1"], 1.2345678901234568e29),
    (["0.000000000000001"] * 3, 3e-15), (["-0.5", "1", "-2.25"], -1.75), ([None], 0.0), (["9" * 45, "1"], 1e45), (["100.10"], 100.1)])
def test_amounts_of_any_length_are_summed_exactly(spark, amounts, total):
    rows = spark.createDataFrame([(x,) for x in amounts], "amount string")
    assert rows.agg(exact_total(F.col("amount"))).first()[0] == total
    assert rows.where(amount_ok(F.col("amount"))).count() == sum(x is not None for x in amounts)
