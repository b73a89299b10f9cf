"""Results read in UTC do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeline.functions.text import parse_sale_time, utc_date


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_sale_times_and_dates_are_utc(new_york):
    df = new_york.createDataFrame(
        [("2025-1-1 0:30:00.0",), ("2025-03-09 02:30:00.0",), ("2025-02-30 01:00:00.0",), ("2025-01-01 00:30:00",)],
        "s string")
    rows = df.select(F.unix_micros(parse_sale_time(F.col("s"))).alias("us"),
                     utc_date(parse_sale_time(F.col("s"))).alias("d")).collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def micros(*args):
        return int((dt.datetime(*args, tzinfo=dt.timezone.utc) - epoch).total_seconds() * 1_000_000)

    assert [(r["us"], r["d"]) for r in rows] == [
        (micros(2025, 1, 1, 0, 30), dt.date(2025, 1, 1)),
        (micros(2025, 3, 9, 2, 30), dt.date(2025, 3, 9)),
        (None, None), (None, None)]
