"""Change alerts of a stream equal the reference, however the walks arrive."""

from __future__ import annotations

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from storeline.operators import changes as CH
from storeline.operators import wlan as W
from storeline.sources.tables import SCHEMAS, read_table
from storeline.streaming import changes

from .helpers import plain_rows, rows_of
from .test_reference_sql import reference_rows

TABLES = ["ap_walk", "ap_sites", "alert_recipients"]
START = datetime.datetime(2025, 4, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_of_a_table_equals_reference(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected = plain_rows(reference_rows(data_dir, "ap_change_alerts", TABLES))
    assert expected and rows_of(changes.ap_change_alerts(spark, data_dir)) == expected


def test_any_split_repeat_and_restart_gives_the_same_table(spark, data_root, scratch):
    # Polls hours apart over several days; access points are missing from many of them.
    rng = random.Random(12)
    sites = spark.createDataFrame([(1, "North", "N", ""), (2, "Near north", "N1", ""), (3, "South", "S", "")],
                                  "site_order int, site string, match_prefix string, strip_text string")
    recipients = spark.createDataFrame([("all", None), ("all", "South"), ("south", "South"), ("near", "Near north")],
                                       "recipient string, site string")
    rows = []
    for poll in range(24):
        at = START + datetime.timedelta(hours=7 * (poll if poll % 5 else poll + 2))
        names = [n for n in ("N1a", "N1b", "N2", "Sé", "S1", "S1", "other") if rng.random() < 0.6]
        for pos, name in enumerate(names):
            rows += [(poll, f"c{poll % 2}", at, "name", pos, name), (poll, f"c{poll % 2}", at, "status", pos, rng.choice("1222"))]
    walk = spark.createDataFrame(rows, SCHEMAS["ap_walk"])
    expected = rows_of(CH.change_alerts(CH.state_changes(W.ap_poll_states(walk)), sites, recipients)
                       .select("controller", "poll_id", "recipient", "polled_at", "went_offline", "came_back"))
    assert expected
    source, state = f"{scratch}/in", f"{scratch}/state"
    part = {row: rng.randrange(5) for row in rows}
    for step in range(5):
        # Names and statuses of a poll may come apart, and some rows come twice.
        arrived = [row for row in rows if part[row] == step or rng.random() < 0.05]
        spark.createDataFrame(arrived, SCHEMAS["ap_walk"]).coalesce(1).write.parquet(f"{source}/b{step}")
        changes.run_change_alerts(spark, f"{source}/b*", sites, recipients, state)
    assert rows_of(changes.stored_change_alerts(spark, state)) == expected
    # A batch that is handled again after a failure changes nothing.
    changes.change_alerts_handler(spark, state, sites, recipients)(spark.createDataFrame(rows[:9], SCHEMAS["ap_walk"]), 2)
    assert rows_of(changes.stored_change_alerts(spark, state)) == expected
