"""Revisions of daily figures, the shareable export and the forecast of returning members."""

from __future__ import annotations

import datetime
import hashlib
import hmac
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storeline.operators import packed as P
from storeline.operators import returns, revisions, sharing
from storeline.operators import sales as S
from storeline.plans import sales
from storeline.sources.tables import read_table

from .helpers import rows_of

DAY = 86_400_000


def packed(spark, folder, rows):
    """An export in ``folder`` of (row key, write time or None, values) rows."""
    def cells(at, values):
        stamp = {} if at is None else {"timestamp": str(at)}
        return "\n".join(json.dumps({"row": "r", "family": "info", "qualifier": q, **stamp, "value": v}) for q, v in values.items())

    spark.createDataFrame([(key, cells(at, values)) for key, at, values in rows], "row_key string, cells string").write.parquet(
        f"{folder}/packed_sales.parquet")
    return folder


def as_of_every_date(spark, data_dir):
    """The history, found by computing the statistics anew for every date."""
    parsed = P.parse_records(read_table(spark, data_dir, "packed_sales")).select(
        "row_key", "version_ts", "version_hash", "reason", *[c.alias(n) for n, c in P.sales_payload().items() if n in ("sale_day", "member_no", "amount")])
    rows = [(r, -1 if r.version_ts is None else r.version_ts // DAY) for r in parsed.collect()]
    history, last = [], {}
    for date in sorted({date for _, date in rows}):
        newest = {}
        for r, written in rows:
            order = (r.version_ts is not None, r.version_ts, r.version_hash)
            if written <= date and (r.row_key not in newest or order > newest[r.row_key][0]):
                newest[r.row_key] = (order, r)
        days = defaultdict(list)
        for _, r in newest.values():
            if r.reason is None:
                days[r.sale_day].append(r)
        for day in days.keys() | last.keys():
            sold = days[day]
            figures = (len(sold), round(sum(float(r.amount) for r in sold), 4) + 0.0, len({r.member_no for r in sold}))
            if last.get(day) != figures:
                history.append((day, None if date < 0 else datetime.date(1970, 1, 1) + datetime.timedelta(days=date), *figures))
            last[day] = figures
    return sorted(history, key=repr)


def rounded(history):
    return sorted(((r.sale_day, r.known_on, r.txn_count, round(r.total_amount, 4), r.member_count) for r in history.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_statistics_of_every_date(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert rounded(sales.daily_sales_revisions(spark, data_dir)) == as_of_every_date(spark, data_dir)


def test_corrections_move_and_remove_sales(spark, scratch):
    def sale(day, amount, member="m"):
        return {"cdmselldate": f"{day} 1:1:1.0", "cdmno": member, "cdmxfje": amount}

    long = "9" * 45
    rows = [("a", DAY, sale("2025-01-01", "0.1")), ("a", 3 * DAY, sale("2025-01-02", "0.1")), ("a", 3 * DAY + 1, sale("2025-01-02", "-2.5")),
            ("b", None, sale("2025-01-01", "5")), ("b", 2 * DAY, sale("2025-01-01", "bad")), ("b", 5 * DAY, sale("2025-01-01", "5.0")),
            ("c", 4 * DAY, sale("2025-01-03", long)), ("c", 6 * DAY, sale("2025-01-03", "1"))]
    first, both = packed(spark, f"{scratch}/first", rows[:4]), packed(spark, f"{scratch}/both", rows + rows[:3])
    rest = packed(spark, f"{scratch}/rest", rows[4:])
    expected = as_of_every_date(spark, both)
    assert ("2025-01-01", datetime.date(1970, 1, 4), 0, 0.0, 0) in expected
    assert rounded(sales.daily_sales_revisions(spark, both)) == expected
    target = f"{scratch}/history"
    assert rounded(sales.daily_sales_revisions(spark, first, target=target)) == as_of_every_date(spark, first)
    for _ in range(2):
        assert rounded(sales.daily_sales_revisions(spark, rest, target=target)) == expected
    assert revisions.daily_revisions(revisions.dated_versions(read_table(spark, both, "packed_sales").limit(0))).collect() == []


def test_shared_export_keeps_the_statistics_and_hides_the_cards(spark, sf001, scratch):
    shared = sales.shareable_sales_export(spark, sf001, secret="s", target=f"{scratch}/shared")
    assert rows_of(S.daily_stats(P.sale_versions(shared).where("reason IS NULL"))) == rows_of(sales.daily_sales_stats(spark, sf001))
    cards = {r[0] for r in sales.usable_sales(spark, sf001).select("member_no").distinct().collect()}
    given = {r[0] for r in P.sale_versions(shared).select("member_no").distinct().collect()}
    assert len(given) == len(cards) and given & cards == {"0"}
    old = P.latest_versions(P.parse_records(read_table(spark, sf001, "packed_sales")), {"cells": F.col("cells")})
    for r in old.withColumnRenamed("cells", "old").join(shared, "row_key").collect():
        for before, after in zip(r.old.split("\n"), r.cells.split("\n"), strict=True):
            before, after = json.loads(before), json.loads(after)
            if before["qualifier"] in ("cdmno", "cdmmemname", "cdmmobile"):
                before.pop("value"), after.pop("value")
            assert before == after


def test_an_empty_secret_is_refused(spark, sf0001):
    with pytest.raises(ValueError, match="empty secret"):
        sales.shareable_sales_export(spark, sf0001, secret="")


def test_pseudonyms_are_keyed_digests(spark):
    # Invented card numbers and secrets.
    cells = [{"qualifier": "cdmno", "value": v, "extra": {"a": [1, 2.5, None, "é\n"]}, "family": "meta"} for v in ("17 ", "", "0", None, 17)]
    cells += [{"qualifier": "cdmmobile", "value": "555"}, {"qualifier": "cdmmemname", "value": None}, {"value": "17 "}, {}]
    record = spark.createDataFrame([("k", "\n".join(map(json.dumps, cells)))], "row_key string, cells string")
    for secret in ("s", "é" * 50):
        def pseudonym(card):
            return hmac.new(secret.encode(), card.encode(), hashlib.sha256).hexdigest()

        got = P.parse_records(record).select(sharing.without_personal_data(secret)).first()[0]
        values = [pseudonym("17 "), pseudonym(""), "0", None, pseudonym("17"), "", None]
        assert [json.loads(line) for line in got.split("\n")] == [{**c, "value": v} for c, v in zip(cells, values)] + cells[7:]


def squared_error(rows, forecast):
    return sum((forecast(r) - r.returned) ** 2 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_return_forecast_beats_the_overall_share(spark, data_root, folder):
    rows = sales.member_return_forecast(spark, os.path.join(data_root, folder)).collect()
    assert len({(r.as_of, r.member_no) for r in rows}) == len(rows) and all(0 <= r.probability <= 1 for r in rows)
    first, last = sorted({r.as_of for r in rows})
    assert (last - first).days == 28 and all((r.returned is None) == (r.as_of == last) for r in rows)
    known = [r for r in rows if r.as_of == first]
    share = sum(r.returned for r in known) / len(known)
    print(folder, len(known), squared_error(known, lambda r: r.probability), squared_error(known, lambda r: share))
    assert len(known) < 500 or squared_error(known, lambda r: r.probability) <= squared_error(known, lambda r: share)


def test_later_sales_change_no_earlier_probability(spark, scratch):
    start = datetime.date(2025, 1, 1)
    rows = [(str(m), start + datetime.timedelta(days=d), 1) for m in range(1, 40) for d in range(m % 5, 150, m)]
    cut = start + datetime.timedelta(days=149 - 28)
    changed = [r for r in rows if r[1] <= cut] + [("1", start + datetime.timedelta(days=149), 3), ("new", cut + datetime.timedelta(days=1), 1)]

    def forecast(rows, models):
        got = returns.return_forecast(spark.createDataFrame(rows, "member_no string, sale_date date, sales bigint"), f"{scratch}/{models}")
        return {(r.as_of, r.member_no): r.probability for r in got.collect()}

    def early(found):
        return {key: p for key, p in found.items() if key[0] == cut}

    before = forecast(rows, "a")
    assert early(before) and early(before) == early(forecast(changed, "b"))
    assert forecast(rows, "a") == before  # with the stored models
    assert forecast([], "c") == {} and set(forecast(rows[:1], "c").values()) == {0.5}
