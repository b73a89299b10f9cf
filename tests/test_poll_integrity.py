"""Counts of the walk validation on odd walks, which are made up for the test."""

from __future__ import annotations

from datetime import datetime, timezone

from storeline.operators import wlan as W
from storeline.sources.tables import SCHEMAS

AT = datetime(2025, 3, 1, 8, tzinfo=timezone.utc)


def test_odd_walks_are_counted(spark):
    walk = spark.createDataFrame([
        (1, "c1", AT, "name", 0, "north-1"), (1, "c1", AT, "name", 0, "north-1"), (1, "c1", AT, "status", 0, "1"),
        (1, "c1", AT, "name", 1, "other"),                                        # no status, no site
        (1, None, None, "name", 2, "a"), (1, "c1", AT, "name", 2, "north-2"),      # two names at one position
        (1, "c1", AT, "name", 3, ""), (1, "c1", AT, "status", 3, None),
        (2, "c2", AT, "status", 0, "2"), (2, "c2", AT, "name", 0, None),
        (3, None, None, "uptime", None, "5"), (3, None, None, "uptime", None, "5"),
        (None, "c4", AT, "name", 0, "north-1"),
    ], SCHEMAS["ap_walk"])
    sites = spark.createDataFrame([(1, "North", "north", ""), (2, "Northern", "nor", "")], SCHEMAS["ap_sites"])
    got = {tuple(r)[0]: (r.controller, r.polled_at is not None, *tuple(r)[3:]) for r in W.poll_integrity(walk, sites).collect()}
    assert got == {1: ("c1", True, 4, 1, 3, 2, 1), 2: ("c2", True, 0, 1, 0, 0, 0), 3: (None, False, 0, 0, 0, 0, 1)}
