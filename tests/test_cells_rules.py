"""Rules of the cell-dump jobs on cells built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storeline.operators import cells as C
from storeline.operators import sales as S

from .helpers import plain_rows, rows_of

SCHEMA = ("table_name string, row_key string, family string, qualifier string, value string, "
          "cell_ts timestamp, pos int")
T = dt.datetime(2025, 1, 1)


def cell(row, qualifier, value, pos, family="info", table="sellday"):
    return (table, row, family, qualifier, value, T, pos)


def test_rows_without_wanted_cells_still_count_with_defaults(spark):
    cells = spark.createDataFrame([
        cell("r1", "cdmselldate", "2025-01-02 10:00:00.0", 0), cell("r1", "cdmno", "M1", 1),
        cell("r1", "cdmxfje", "2.50", 2),
        cell("r2", "cdmbillno", "B2", 0),                       # none of the four sale cells
        cell("r3", "cdmxfje", "abc", 0),                        # unreadable amount: left out
        cell("r4", "cdmno", "M9", 0, family="meta"),            # other family only: no sale row
    ], SCHEMA)
    got = S.daily_stats(C.sales_from_fields(cells))
    assert rows_of(got) == plain_rows([("2025-01-02", 1, 2.5, 1), ("0", 1, 0.0, 1)])


def test_documents_keep_every_field_unless_restricted(spark):
    cells = spark.createDataFrame([
        cell("d", "cdmselldate", "2025-1-2 3:4:5.0", 0), cell("d", "cdmxfje", " 7.00 ", 1),
        cell("d", "cdmkkmktid", "9998", 2), cell("d", "cdmbillno", "B1", 3), cell("d", "", "", 4),
        cell("q", "cdmselldate", "2025-01-02 03:04:05", 0), cell("q", "cdmxfje", "1.00", 1)], SCHEMA)
    full = {r["row_key"]: r for r in C.sale_documents(cells).collect()}
    assert full["d"]["fields"] == {"info:cdmselldate": "2025-1-2 3:4:5.0", "info:cdmxfje": " 7.00 ",
                                   "info:cdmkkmktid": "9998", "info:cdmbillno": "B1", "info:": ""}
    assert (full["d"]["sold_at"], full["d"]["amount"], full["d"]["reason"]) == (dt.datetime(2025, 1, 2, 3, 4, 5),
                                                                                7.0, None)
    assert full["q"]["reason"] == "bad_time"
    narrow = C.sale_documents(cells, C.REPORT_FIELDS).where(F.col("row_key") == "d").collect()[0]
    assert set(narrow["fields"]) == {"info:cdmselldate", "info:cdmxfje", "info:cdmkkmktid"}


def test_card_rows_exist_without_wanted_cells(spark):
    cells = spark.createDataFrame([
        cell("c1", "cdmno", "860001", 0, family="base", table="cardinfo"),
        cell("c1", "cdmno", "860002", 3, family="base", table="cardinfo"),
        cell("c1", "cdmopendate", "2024-8-8 0:0:0.0", 1, family="base", table="cardinfo"),
        cell("c2", "other", "x", 0, family="ext", table="cardinfo")], SCHEMA)
    got = C.member_cards(cells).select("row_key", "card_no", "opened_at")
    assert rows_of(got) == plain_rows([("c1", "860002", dt.datetime(2024, 8, 8)), ("c2", None, None)])
