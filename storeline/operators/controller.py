"""Controller device lists and guest authorisation.

Device-list responses are parsed with Spark's JSON reader and an explicit
schema; a body that is not valid JSON is quarantined instead of failing the
job.  The guest whitelist is a line file whose first
tab-separated field is the guest MAC.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.text import json_objects, only_one
from storeline.operators.common import with_every

# Devices stay text at first, so that an odd field of one leaves the others readable.
PAYLOAD_FIELDS = "data array<string>"
DEVICE_FIELDS = "mac string, name string, type string, uptime bigint, vap_table array<struct<ap_mac string>>"

GRANTED_STATUS = 200
GRANT_MINUTES = 1440


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body) and ``valid`` (the body is one JSON object)."""
    return (payloads.withColumn("parsed", json_objects(F.col("body"), PAYLOAD_FIELDS))
            .withColumn("doc", only_one(F.col("parsed"))).drop("parsed")
            .withColumn("valid", F.col("doc").isNotNull()))


def payload_quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select("payload_id", "fetched_at", "body")


def devices(parsed: DataFrame) -> DataFrame:
    """One typed row per device of every valid payload."""
    return _listed_devices(parsed).drop("uptime")


def _listed_devices(parsed: DataFrame) -> DataFrame:
    exploded = parsed.where(F.col("valid")).select(
        "payload_id", "fetched_at", F.posexplode("doc.data").alias("device_pos", "device")).withColumn(
        "d", F.from_json("device", DEVICE_FIELDS))
    vap = F.col("d.vap_table")
    return exploded.select(
        "payload_id", F.col("device_pos").cast("int").alias("device_pos"), "fetched_at",
        F.col("d.mac").alias("mac"), F.col("d.name").alias("name"), F.col("d.type").alias("type"),
        F.when(vap.isNotNull(), F.size(vap)).cast("int").alias("radio_count"),
        F.try_element_at(vap, F.lit(1))["ap_mac"].alias("first_ap_mac"), F.col("d.uptime").alias("uptime"))


def restart_targets(parsed: DataFrame) -> DataFrame:
    """MAC of each device's first radio entry; devices without one give no row."""
    return (devices(parsed).where(F.col("first_ap_mac").isNotNull())
            .select("payload_id", "device_pos", F.col("first_ap_mac").alias("ap_mac")))


def latest_devices(parsed: DataFrame) -> DataFrame:
    """Per device MAC: details from the newest payload listing it, and payloads seen."""
    listed = devices(parsed).where(F.col("mac").isNotNull())
    newest = F.max_by(F.struct("fetched_at", "name", "type", "radio_count", "first_ap_mac"),
                      F.struct("fetched_at", "payload_id", (-F.col("device_pos")).alias("rank")))
    out = listed.groupBy("mac").agg(newest.alias("n"), F.count_distinct("payload_id").alias("payloads_seen"))
    return out.select("mac", F.col("n.fetched_at").alias("last_seen_at"), F.col("n.name").alias("name"),
                      F.col("n.type").alias("type"), F.col("n.radio_count").alias("radio_count"),
                      F.col("n.first_ap_mac").alias("first_ap_mac"), "payloads_seen")


def reboots(parsed: DataFrame) -> DataFrame:
    """Reboots of each device, found where it started after it was last seen.

    A device is seen in a payload that lists it with its seconds since the start;
    of several such entries in a payload the first counts.  The window holds the
    payloads that list one device.
    """
    seen = (_listed_devices(parsed).where("mac IS NOT NULL AND uptime >= 0").groupBy("mac", "fetched_at", "payload_id")
            .agg(F.min_by(F.struct("uptime", "name", "type"), "device_pos").alias("device")))
    # An uptime beyond the range of times gives no start, and so no reboot.
    started = F.try_subtract(F.unix_micros("fetched_at"), F.try_multiply("device.uptime", F.lit(1_000_000)))
    before = F.lag("fetched_at").over(Window.partitionBy("mac").orderBy("fetched_at", "payload_id"))
    return (seen.select("mac", started.alias("started"), before.alias("seen_before"), "fetched_at", "device")
            .where(F.col("started") > F.unix_micros("seen_before"))
            .select("mac", F.timestamp_micros("started").alias("rebooted_at"), "seen_before", F.col("fetched_at").alias("seen_after"),
                    "device.name", "device.type"))


def whitelist_entries(lines: DataFrame) -> DataFrame:
    """Guest MAC of each whitelist line: text before the first tab, trimmed; blanks dropped."""
    mac = F.btrim(F.split_part(F.col("line"), F.lit("\t"), F.lit(1)), F.lit(" \t\r"))
    return lines.select("line_no", mac.alias("mac")).where(F.col("mac") != F.lit(""))


def auth_report(lines: DataFrame, responses: DataFrame, minutes: int = GRANT_MINUTES) -> DataFrame:
    """Per run and whitelist entry: response, outcome and minutes granted.

    Every entry is reported in every run seen in the responses (the run list
    is small and, after a size check, exploded per entry with no join); a
    missing response is ``no_response`` and never stops the other entries.
    """
    entries = whitelist_entries(lines)
    runs = responses.select("run_id").distinct()
    # the latest response wins; equal times fall back to the higher status so reruns agree
    latest = F.max_by(F.struct("responded_at", "http_status"), F.struct("responded_at", "http_status"))
    answer = (responses.groupBy("run_id", "line_no").agg(latest.alias("r"))
              .select("run_id", "line_no", F.col("r.responded_at").alias("responded_at"),
                      F.col("r.http_status").alias("http_status")))
    grid = with_every(entries, runs, F.col("run_id"), "run_id")
    joined = grid.join(answer, ["run_id", "line_no"], "left")
    outcome = (F.when(F.col("http_status").isNull(), F.lit("no_response"))
               .when(F.col("http_status") == F.lit(GRANTED_STATUS), F.lit("granted"))
               .otherwise(F.lit("failed")))
    return joined.select(
        "run_id", "line_no", "mac", "responded_at", "http_status", outcome.alias("outcome"),
        F.when(outcome == F.lit("granted"), F.lit(minutes)).cast("int").alias("minutes"))


def run_summary(report: DataFrame) -> DataFrame:
    return report.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("outcome") == "granted").alias("granted"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.count_if(F.col("outcome") == "no_response").alias("no_response"),
        F.min("responded_at").alias("first_response_at"),
        F.max("responded_at").alias("last_response_at"))


def whitelist_duplicates(lines: DataFrame) -> DataFrame:
    return (whitelist_entries(lines).groupBy("mac")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"))
            .where(F.col("occurrences") >= 2))


def access_history(report: DataFrame) -> DataFrame:
    granted = F.col("outcome") == F.lit("granted")
    return report.groupBy("mac").agg(
        F.count_distinct("line_no").alias("lines"),
        F.count_distinct(F.when(granted, F.col("run_id"))).alias("runs_granted"),
        F.coalesce(F.sum(F.when(granted, F.col("minutes"))), F.lit(0)).cast("bigint").alias("minutes_granted"),
        F.max(F.when(granted, F.col("responded_at"))).alias("last_granted_at"))


def access_periods(report: DataFrame) -> DataFrame:
    """Unbroken periods in which each guest device had access, from the granted rows of :func:`auth_report`.

    Differently written addresses of a device belong together; grants that overlap
    or touch form one period.  The windows hold the grants of one device.
    """
    device = F.translate("mac", f"{ascii_uppercase}:-", ascii_lowercase)
    until = F.timestamp_micros(F.unix_micros("responded_at") + F.col("minutes").cast("bigint") * 60_000_000)
    grants = report.where("outcome = 'granted'").select(device.alias("device"), F.col("responded_at").alias("start"), until.alias("until"))
    in_time = Window.partitionBy("device").orderBy("start", "until")
    reached = F.max("until").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = grants.withColumn("begins", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    return (begins.withColumn("period", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("device", "period")
            .agg(F.min("start").alias("access_from"), F.max("until").alias("access_until"), F.count(F.lit(1)).alias("grants"))
            .drop("period"))
