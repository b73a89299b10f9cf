"""Projection, version and validity rules of the packed export, on records built here.

All records, member numbers and amounts below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from storeline.operators import packed as P
from storeline.operators import sales as S

from .helpers import plain_rows, rows_of


def cell(row, qualifier, value, ts=1_700_000_000_000, family="info"):
    return json.dumps({"row": row, "family": family, "qualifier": qualifier,
                       "timestamp": str(ts), "type": "Put", "value": value})


def record(row, cells, ts=1_700_000_000_000):
    return (row, "\n".join(cell(row, q, v, ts, fam) for fam, q, v in cells))


def info(**values):
    return [("info", q, v) for q, v in values.items()]


def sales_case():
    return [
        record("r1", info(cdmselldate="2024-03-01 09:00:00.0", cdmno="M1", cdmxfje="10.50", cdmxfmktid="1001")),
        record("r2", info(cdmselldate="2024-03-01 23:59:59.0", cdmno="M1", cdmxfje="-2.50", cdmxfmktid="1002")),
        record("r3", info(cdmselldate="2024-03-01 12:00:00.0", cdmxfje="4.00", cdmxfmktid="1001")),
        record("r4", info(cdmselldate="2024-03-02 00:00:00.0", cdmno="M2", cdmxfmktid="1001")),
        record("r5", info(cdmno="M3", cdmxfje="7.00", cdmxfmktid="1001")),
        record("r6", [("info", "cdmselldate", "2024-03-02 08:00:00.0"), ("info", "cdmno", "M3"),
                      ("info", "cdmxfje", "1.00"), ("info", "cdmxfje", "3.00"),
                      ("info", "cdmxfmktid", "1001")]),
    ]


def packed_df(spark, rows):
    return spark.createDataFrame(rows, "row_key string, cells string")


def stats(spark, rows, strict=False):
    versions = P.sale_versions(packed_df(spark, rows), strict)
    return S.daily_stats(versions.where(F.col("reason").isNull()))


def test_defaults_and_last_cell_wins(spark):
    assert rows_of(stats(spark, sales_case())) == plain_rows([
        ("0", 1, 7.0, 1), ("2024-03-01", 3, 12.0, 2), ("2024-03-02", 2, 3.0, 2)])


def test_strict_projection_defaults_whole_row(spark):
    assert rows_of(stats(spark, sales_case(), strict=True)) == plain_rows([
        ("0", 3, 0.0, 1), ("2024-03-01", 2, 8.0, 1), ("2024-03-02", 1, 3.0, 1)])


def test_one_aggregate_equals_three_joined(spark):
    versions = P.sale_versions(packed_df(spark, sales_case())).where(F.col("reason").isNull())
    assert rows_of(S.daily_stats(versions)) == rows_of(
        S.daily_stats_joined(versions).select("sale_day", "txn_count", "total_amount", "member_count"))


@pytest.mark.parametrize("amount,reason", [
    ("abc", "bad_amount"), ("", "bad_amount"), ("N/A", "bad_amount"), ("1,299.00", "bad_amount"),
    ("nan", "bad_amount"), ("12.3.4", "bad_amount"), ("1d", "bad_amount"), (" 42.69 ", None),
    ("-18.18", None), ("7", None)])
def test_amount_validity(spark, amount, reason):
    rows = [record("x", info(cdmselldate="2024-03-01 09:00:00.0", cdmno="M1", cdmxfje=amount))]
    got = P.sale_versions(packed_df(spark, rows)).collect()[0]
    assert got["reason"] == reason


def test_bad_records_are_quarantined_with_reason(spark):
    good = record("g", info(cdmselldate="2024-03-01 09:00:00.0", cdmxfje="1.00"))
    broken = ("j", good[1] + "\n{bad")
    empty = ("e", "")
    blank = ("w", "   ")
    versions = P.sale_versions(packed_df(spark, [good, broken, empty, blank]))
    assert {(r["row_key"], r["reason"]) for r in versions.collect()} == {
        ("g", None), ("j", "bad_json"), ("e", "empty_cells"), ("w", "empty_cells")}
    assert versions.where("row_key = 'j'").collect()[0]["bad_cells"] == broken[1]


def test_other_families_never_contribute(spark):
    rows = [record("m", [("meta", "cdmno", "WRONG"), ("info", "cdmselldate", "2024-03-01 09:00:00.0"),
                         ("info", "cdmxfje", "5.00")])]
    got = P.sale_versions(packed_df(spark, rows)).collect()[0]
    assert got["member_no"] == "0"


def test_newest_delivery_wins_even_when_bad(spark):
    old = record("k", info(cdmselldate="2024-03-01 09:00:00.0", cdmno="M1", cdmxfje="1.00"), ts=1000)
    new = record("k", info(cdmselldate="2024-03-02 09:00:00.0", cdmno="M1", cdmxfje="2.00"), ts=2000)
    newer_bad = record("k", info(cdmselldate="2024-03-03 09:00:00.0", cdmno="M1", cdmxfje="abc"), ts=3000)
    got = P.sale_versions(packed_df(spark, [new, old, old])).collect()
    assert [(r["sale_day"], float(r["amount"])) for r in got] == [("2024-03-02", 2.0)]
    got = P.sale_versions(packed_df(spark, [new, newer_bad, old])).collect()
    assert [r["reason"] for r in got] == ["bad_amount"]


def test_sale_day_is_first_ten_characters_unparsed(spark):
    rows = [record("u", info(cdmselldate="2025-3-1 9:5:7.0", cdmxfje="1.00"))]
    assert P.sale_versions(packed_df(spark, rows)).collect()[0]["sale_day"] == "2025-3-1 9"


def test_exact_amount_sum(spark):
    rows = [record(f"a{i}", info(cdmselldate="2024-03-01 09:00:00.0", cdmxfje="0.10")) for i in range(10)]
    assert rows_of(stats(spark, rows)) == [("2024-03-01", 10, 1.0, 1)]


def test_positional_projection(spark):
    fillers = [("info", f"q{i:02d}", f"v{i}") for i in range(21)]
    fillers[10] = ("info", "any", "M9")
    fillers[12] = ("info", "any", "2024-05-06 07:08:09.0")
    fillers[19] = ("info", "any", " 3.50 ")
    fillers[20] = ("info", "any", "1003")
    rows = [record("p", fillers), record("short", fillers[:20])]
    out = P.latest_versions(P.parse_records(packed_df(spark, rows)), P.positional_payload())
    got = {r["row_key"]: r for r in out.collect()}
    assert got["short"]["reason"] == "short_row"
    p = got["p"]
    assert (p["sale_day"], p["member_no"], float(p["amount"]), p["spend_store"], p["reason"]) == (
        "2024-05-06", "M9", 3.5, "1003", None)


def test_ragged_values_in_line_order(spark):
    rows = [record("q", [("info", "cdmno", "M1"), ("info", "cdmselldate", "2024-03-01 09:00:00.0"),
                         ("info", "cdmxfje", " 2.00 "), ("info", "cdmno", "M2")])]
    out = P.latest_versions(P.parse_records(packed_df(spark, rows)), P.ragged_payload()).collect()[0]
    assert out["vals"] == ["M1", "2024-03-01", "2.00", "M2"]


def test_out_of_range_cell_timestamps_do_not_fail(spark):
    # made-up record whose write time is far outside the timestamp range
    row = record("z", info(cdmselldate="2024-03-01 09:00:00.0", cdmxfje="1.00"), ts=99_999_999_999_999_999)
    parsed = P.parse_records(packed_df(spark, [row]))
    got = P.latest_versions(parsed, P.sale_written_payload()).collect()[0]
    assert got["written_at"] is None and got["reason"] is None


# Made-up records; all but the first two are damaged or oddly written on purpose.
@pytest.mark.parametrize("text,at_once", [
    ('{"family":"info","qualifier":"a","value":"1"}\n{"family":"info","qualifier":"b","value":{"c":2}}', True),
    ('{"value":"a, {b"}', True),
    ('{"value":"[sale]"}\n{"value":"2"}', False),
    ('{"value":[{"a":1}\n{"b":2}]}\n{"value":"3"},{"value":"4"}', False),
    ('{"value":"1"},{"value":"2"}]\n{"value":"3"}', False),
    ('{"value":"1"\n"family":"x"},{"value":"2"}', False),
    ('{"value":"1"},{"value":"2"}\n{"value":"3"}', False),
    ('{"value":[1\n{"value":"2"}', False),
    ('{"value":"1\n{"}', False),
    ('{"value":"1"}\r\n{"value":"2"}\r', True),
    (' {"value":"1"}\n{"value":"2"}', False),
    ('{"value":"1"}\n', False),
    ("{'value':'1'}", False),
    ("", False),
    (None, False)])
def test_records_read_at_once_give_the_objects_of_their_lines(spark, text, at_once):
    parsed = P.parse_records(packed_df(spark, [("r", text)]))
    got = parsed.select("objs", P.line_objects(F.col("lines")).alias("expected"),
                        (F.size("at_once") == F.size("lines")).alias("at_once")).first()
    assert got["objs"] == got["expected"]
    assert bool(got["at_once"]) == at_once


def test_texts_without_lines_keep_their_reasons(spark):
    rows = [("null", None), ("empty", ""), ("blank", " \n\t\r\n"), ("broken", "\n{bad")]
    got = {r["row_key"]: r["reason"] for r in P.parse_records(packed_df(spark, rows)).collect()}
    assert got == {"null": None, "empty": "empty_cells", "blank": "empty_cells", "broken": "bad_json"}
