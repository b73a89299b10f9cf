"""Access periods of guest devices equal a plain walk over the sorted grants."""

from __future__ import annotations

import datetime
import os

import pytest

from storeline.operators.controller import access_periods
from storeline.plans import network


def periods(report) -> set:
    found = {}
    for r in sorted((r for r in report if r.outcome == "granted"), key=lambda r: r.responded_at):
        device = "".join(c.lower() if c.isascii() else c for c in r.mac if c not in ":-")
        until = r.responded_at + datetime.timedelta(minutes=r.minutes)
        mine = found.setdefault(device, [])
        if mine and r.responded_at <= mine[-1][1]:
            mine[-1] = (mine[-1][0], max(mine[-1][1], until), mine[-1][2] + 1)
        else:
            mine.append((r.responded_at, until, 1))
    return {(device, *period) for device, mine in found.items() for period in mine}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_of_a_table(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected = periods(network.guest_whitelist_auth_report(spark, data_dir).collect())
    got = [tuple(r) for r in network.guest_access_periods(spark, data_dir).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected


def test_touching_and_nested_grants_are_one_period(spark):
    # These addresses are made up for the test.
    start = datetime.datetime(2025, 4, 1)
    grants = [("AA:bb", 0, 60), ("aa-BB", 10, 5), ("aabb", 60, 10), ("aabb", 71, 1), ("É:1", 0, 1)]
    rows = [(mac, start + datetime.timedelta(minutes=at), "granted", m) for mac, at, m in grants] + [("aabb", start, "failed", None)]
    report = spark.createDataFrame(rows, "mac string, responded_at timestamp, outcome string, minutes int")
    assert {tuple(r) for r in access_periods(report).collect()} == periods(report.collect())
    assert {(r.device, r.grants) for r in access_periods(report).collect()} == {("aabb", 3), ("aabb", 1), ("É1", 1)}
