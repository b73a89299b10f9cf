"""Access points that went offline or came back between two polls, and whom to tell.

An access point is a name at a controller.  Its state in a poll is compared with
the latest earlier poll that lists it; before its first poll it counts as online.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.operators import wlan as W

AP = ["controller", "ap_name"]
CHANGE_COLUMNS = ["controller", "ap_name", "poll_id", "polled_at", "offline"]


def earlier(column: str, otherwise: Column) -> Column:
    """``column`` of the access point's previous row in time order."""
    return F.coalesce(F.lag(column).over(Window.partitionBy(*AP).orderBy("polled_at", "poll_id")), otherwise)


def state_changes(states: DataFrame) -> DataFrame:
    """The rows of per-poll states (:func:`storeline.operators.wlan.ap_poll_states`) that differ from the row before."""
    return (states.withColumn("was_offline", earlier("offline", F.lit(False)))
            .where("offline != was_offline").select(*CHANGE_COLUMNS))


def change_alerts(changes: DataFrame, sites: DataFrame, recipients: DataFrame) -> DataFrame:
    """One row per controller, poll and recipient with a change in the recipient's sites; names in code point order."""
    told = W.recipient_sites(recipients, sites).select("recipient", "site")
    per_site = W.per_site(W.assign_sites(changes, sites))

    def names(offline: bool) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("offline") == offline, F.col("ap_name"))))

    return (per_site.join(told, "site").groupBy("controller", "poll_id", "recipient")
            .agg(F.max("polled_at").alias("polled_at"), names(True).alias("went_offline"), names(False).alias("came_back")))
