"""A stream of controller walks that keeps the table of change alerts right.

A poll that arrives late changes two comparisons of each access point in it: its
own, and that of the next poll that lists the access point.  To find both
without reading the whole history, the state folder holds

* ``walk``: the rows as they came, in folders of consecutive polls;
* ``states``: each access point in each poll, in a folder for each day;
* ``days``: each access point's first and last state of each day it was seen;
* ``changes``: the polls in which an access point changed, corrected as needed;
* ``alerts``: the result, in which a poll's rows are replaced together.

A batch reads the states of the days it touches, and one or two rows for each
other day.  Each log ignores a batch that comes again after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.text import utc_date
from storeline.operators import changes as CH
from storeline.operators import wlan as W
from storeline.session import run_dir
from storeline.sources import store
from storeline.sources.tables import SCHEMAS, read_table, table_path
from storeline.streaming import jobs as J

_STATE = "controller string, ap_name string, poll_id bigint, polled_at timestamp, offline boolean"
_END = "struct<polled_at: timestamp, poll_id: bigint, offline: boolean>"
_MARKS = f"{J.DELETED} boolean, {J.BATCH} bigint"
_DAYS = f"controller string, ap_name string, day int, first {_END}, last {_END}, {_MARKS}"
_CHANGES = f"{_STATE}, {_MARKS}"
_ALERTS = ("controller string, poll_id bigint, recipient string, polled_at timestamp, went_offline array<string>, "
           f"came_back array<string>, {_MARKS}")
_CHANGE_KEY = [*CH.AP, "poll_id"]
_POLL = ["controller", "poll_id"]


def _merged(states: DataFrame) -> DataFrame:
    """One state per access point and poll; rows that arrive later can only add that it is offline."""
    return states.groupBy(*_CHANGE_KEY).agg(F.max("polled_at").alias("polled_at"), F.max("offline").alias("offline"))


def _day(polled_at: str = "polled_at"):
    return F.unix_date(utc_date(F.col(polled_at)))


def affected_states(states: DataFrame, days: DataFrame, polls: DataFrame) -> DataFrame:
    """States in ``polls`` and those next after them, with ``changed``.

    ``states`` are complete for the days of the polls; ``days`` has the first and
    last state of every day.  The last state of another day serves only as what
    comes before, and the first one as what comes next.
    """
    other = days.join(states.select(_day().alias("day")).distinct(), "day", "left_anti")
    ends = other.select(*CH.AP, F.explode(F.array(
        F.struct(F.col("first").alias("end"), F.lit(True).alias("exact")),
        F.struct(F.col("last").alias("end"), (F.col("first") == F.col("last")).alias("exact")))).alias("e"))
    ends = (ends.select(*CH.AP, "e.end.poll_id", "e.end.polled_at", "e.end.offline", "e.exact")
            .groupBy(*_CHANGE_KEY, "polled_at", "offline").agg(F.max("exact").alias("exact")).withColumn("touched", F.lit(False)))
    touched = states.join(polls.select(*_POLL, F.lit(True).alias("touched")), _POLL, "left")
    line = (touched.select(*CH.CHANGE_COLUMNS, F.lit(True).alias("exact"), F.coalesce("touched", F.lit(False)).alias("touched"))
            .unionByName(ends))
    compared = line.select("*", CH.earlier("offline", F.lit(False)).alias("was_offline"),
                           CH.earlier("touched", F.lit(False)).alias("after_touched"))
    return (compared.where("exact AND (touched OR after_touched)")
            .select(*CH.CHANGE_COLUMNS, (F.col("offline") != F.col("was_offline")).alias("changed")))


def change_alerts_handler(spark: SparkSession, state: str, sites: DataFrame, recipients: DataFrame):
    roots = {name: f"{state}/{name}" for name in ("walk", "states", "days", "changes", "alerts")}

    def tagged(rows: DataFrame, deleted, batch_id: int) -> DataFrame:
        return rows.withColumn(J.DELETED, deleted).withColumn(J.BATCH, F.lit(batch_id).cast("bigint"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = J.log_batch(batch.withColumn(J.BUCKET, J.range_bucket("poll_id", J.POLL_RANGE)), roots["walk"], batch_id,
                           SCHEMAS["ap_walk"])
        walk = (store.read_batches(spark, roots["walk"], SCHEMAS["ap_walk"], J.BUCKET, J.touched_buckets(rows))
                .join(rows.select("poll_id").distinct(), "poll_id", "left_semi"))
        seen = W.ap_poll_states(walk).select(*CH.CHANGE_COLUMNS).withColumn(J.BUCKET, _day()).persist()
        store.append_batch(seen, roots["states"], batch_id, partition_by=[J.BUCKET])

        polls, aps = seen.select(*_POLL).distinct(), seen.select(*CH.AP).distinct()
        states = _merged(store.read_batches(spark, roots["states"], _STATE, J.BUCKET, J.touched_buckets(seen))
                         .join(aps, CH.AP, "left_semi")).persist()
        end = F.struct("polled_at", "poll_id", "offline")
        store.append_batch(tagged(states.groupBy(*CH.AP, _day().alias("day")).agg(F.min(end).alias("first"), F.max(end).alias("last")),
                                  F.lit(False), batch_id), roots["days"], batch_id)
        days = J.latest_per_key(store.read_batches(spark, roots["days"], _DAYS).join(aps, CH.AP, "left_semi"), [*CH.AP, "day"])

        # What did not change is written only where a change was stored before.
        stored = store.read_batches(spark, roots["changes"], _CHANGES).select(*_CHANGE_KEY, F.lit(True).alias("stored")).distinct()
        changes = (affected_states(states, days, polls).join(stored, _CHANGE_KEY, "left").where("changed OR stored")
                   .select(*CH.CHANGE_COLUMNS, "changed"))
        store.append_batch(tagged(changes, ~F.col("changed"), batch_id).drop("changed"), roots["changes"], batch_id)

        logged = store.read_batches(spark, roots["changes"], _CHANGES)
        redone = logged.where(F.col(J.BATCH) == batch_id).select(*_POLL).distinct()
        current = J.latest_per_key(logged.join(redone, _POLL, "left_semi"), _CHANGE_KEY)
        alerts = CH.change_alerts(current, sites, recipients)
        # A poll whose alerts all vanished still replaces its earlier ones.
        store.append_batch(tagged(alerts, F.lit(False), batch_id)
                           .unionByName(tagged(redone, F.lit(True), batch_id), allowMissingColumns=True), roots["alerts"], batch_id)
        seen.unpersist()
        states.unpersist()
        J.compact_if_long(spark, roots["walk"], SCHEMAS["ap_walk"], J.BUCKET, J.range_bucket("poll_id", J.POLL_RANGE),
                          DataFrame.distinct)
        J.compact_if_long(spark, roots["states"], _STATE, J.BUCKET, _day(), _merged)
        J.compact_if_long(spark, roots["days"], _DAYS, reduce=J.newest_per_key([*CH.AP, "day"]))
        J.compact_if_long(spark, roots["changes"], _CHANGES, reduce=J.newest_per_key(_CHANGE_KEY))
        J.compact_if_long(spark, roots["alerts"], _ALERTS, reduce=J.newest_batch_of(_POLL))

    return handle


def run_change_alerts(spark: SparkSession, source: str, sites: DataFrame, recipients: DataFrame, state: str,
                      **stream_options) -> None:
    """Keep the alerts at ``state`` current over walks arriving at ``source``; goes on where the last run stopped."""
    J.run_stream(spark, source, SCHEMAS["ap_walk"], change_alerts_handler(spark, state, sites, recipients),
                 f"{state}/checkpoint", **stream_options)


def stored_change_alerts(spark: SparkSession, state: str) -> DataFrame:
    return J.latest_batch_groups(store.read_batches(spark, f"{state}/alerts", _ALERTS), _POLL)


def ap_change_alerts(spark: SparkSession, data_dir: str, state: str | None = None, **stream_options) -> DataFrame:
    """What to tell each recipient after each poll: the access points that went offline or came back.

    With a ``state`` folder a later call takes in only what has arrived since.
    """
    state = state or run_dir(spark, "ap_change_alerts")
    run_change_alerts(spark, J.exact_glob(table_path(data_dir, "ap_walk")), read_table(spark, data_dir, "ap_sites"),
                      read_table(spark, data_dir, "alert_recipients"), state, **stream_options)
    return stored_change_alerts(spark, state)
