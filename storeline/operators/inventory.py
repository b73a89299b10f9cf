"""Switch inventory and nightly configuration backups.

Host list lines carry a host name, an address and an enabled flag separated
by runs of white space.  A backup attempt has two steps: an address and
reachability check (shape of the address, then the ``0%`` token of the ping
output) and the backup session.  Per-run summaries list host names in
inventory order; the order is data (``line_no``), sorted inside each run's
group, so it survives distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.text import has_token, ip_shape_ok, trim_ws, utc_date, ws_tokens

ENABLED_FLAG = "Y"
REACHABLE_TOKEN = "0%"


def parse_host_lines(lines: DataFrame) -> DataFrame:
    """Host, address, flag, enabled flag and address check per non-blank host line."""
    tokens = ws_tokens(F.col("line"))
    parsed = lines.select("line_no", "list_name", tokens.alias("tokens")).where(F.size("tokens") > 0)
    flag = F.try_element_at("tokens", F.lit(3))
    ip = F.try_element_at("tokens", F.lit(2))
    return parsed.select(
        "line_no", "list_name",
        F.try_element_at("tokens", F.lit(1)).alias("host"),
        ip.alias("ip"),
        flag.alias("flag"),
        F.coalesce(flag == F.lit(ENABLED_FLAG), F.lit(False)).alias("enabled"),
        ip_shape_ok(ip).alias("ip_ok"))


def reachability(attempts: DataFrame) -> DataFrame:
    """Whether each captured ping output holds the whole token ``0%``."""
    return attempts.select("run_id", "line_no",
                           has_token(F.col("ping_output"), REACHABLE_TOKEN).alias("reachable"))


def enabled_attempts(hosts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Attempts of enabled hosts, copies removed, with both step results.

    Adds ``reachable`` (null when the address check failed, so no ping ran),
    ``check_failed`` and ``outcome``.
    """
    enabled = hosts.where(F.col("enabled")).select("line_no", "host", "ip", "ip_ok")
    once = attempts.dropDuplicates(["run_id", "line_no"])
    joined = once.join(enabled, "line_no")
    reachable = F.when(F.col("ip_ok"), has_token(F.col("ping_output"), REACHABLE_TOKEN))
    outcome = (F.when(~F.col("ip_ok"), F.lit("check_failed"))
               .when(~F.col("reachable"), F.lit("unreachable"))
               .when(F.col("session_ok"), F.lit("succeeded"))
               .when(~F.col("session_ok"), F.lit("session_failed"))
               .otherwise(F.lit("unknown")))
    return (joined
            .withColumn("reachable", reachable)
            .withColumn("check_failed", ~F.coalesce(F.col("reachable"), F.lit(False)))
            .withColumn("outcome", outcome))


def attempt_outcomes(hosts: DataFrame, attempts: DataFrame) -> DataFrame:
    return enabled_attempts(hosts, attempts).select(
        "run_id", "line_no", "run_at", "host", "ip", "ip_ok", "reachable", "session_ok", "outcome")


# Consecutive host lines whose entries are ordered and joined in one task
# before a run's pieces are concatenated.
SUMMARY_CHUNK_LINES = 4096


def run_summary(hosts: DataFrame, attempts: DataFrame, chunk_lines: int = SUMMARY_CHUNK_LINES) -> DataFrame:
    """Per run: hosts whose steps succeeded and failed, in inventory order, and counts.

    Each attempt adds a failed check entry (step 0) when its check failed and
    a session entry (step 1) when the session was logged.  The lists are built
    in two levels: entries are sorted and joined per run and chunk of
    consecutive line numbers (spread over tasks), then a run's chunk strings
    are concatenated in chunk order, so no task sorts a whole night's entries.
    """
    tried = enabled_attempts(hosts, attempts)
    check = F.when(F.col("check_failed"), F.struct(F.col("line_no"), F.lit(0).alias("step"),
                                                   F.lit("failed").alias("result"), F.col("host")))
    session = F.when(F.col("session_ok").isNotNull(), F.struct(
        F.col("line_no"), F.lit(1).alias("step"),
        F.when(F.col("session_ok"), F.lit("succeeded")).otherwise(F.lit("failed")).alias("result"),
        F.col("host")))
    entries = (tried.select("run_id", F.explode(F.array(check, session)).alias("e"))
               .where(F.col("e").isNotNull())
               .withColumn("chunk", F.floor(F.col("e.line_no") / F.lit(chunk_lines))))

    def hosts_of(result: str):
        return F.transform(F.filter(F.col("sorted"), lambda e: e["result"] == F.lit(result)),
                           lambda e: e["host"])

    pieces = (entries.groupBy("run_id", "chunk")
              .agg(F.array_sort(F.collect_list("e")).alias("sorted"))
              .select("run_id", F.struct(
                  F.col("chunk"),
                  F.array_join(hosts_of("succeeded"), ",").alias("ok"),
                  F.array_join(hosts_of("failed"), ",").alias("bad"),
                  F.size(hosts_of("succeeded")).alias("n_ok"),
                  F.size(hosts_of("failed")).alias("n_bad")).alias("piece")))
    per_run = (pieces.groupBy("run_id")
               .agg(F.array_sort(F.collect_list("piece")).alias("pieces")))

    def joined(field: str):
        texts = F.filter(F.transform(F.col("pieces"), lambda p: p[field]), lambda t: t != F.lit(""))
        return F.coalesce(F.array_join(texts, ","), F.lit(""))

    def total(field: str):
        return F.coalesce(F.aggregate(F.col("pieces"), F.lit(0).cast("bigint"),
                                      lambda acc, p: acc + p[field].cast("bigint")), F.lit(0).cast("bigint"))

    runs = attempts.groupBy("run_id").agg(F.max("run_at").alias("run_at"))
    return runs.join(per_run, "run_id", "left").select(
        "run_id", "run_at", joined("ok").alias("succeeded"), joined("bad").alias("failed"),
        total("n_ok").alias("n_succeeded"), total("n_bad").alias("n_failed"))


def backup_manifest(hosts: DataFrame, attempts: DataFrame, loopback_ips: list[str] | None = None) -> DataFrame:
    """Archive names of the backups taken, and whether the loopback source was used."""
    done = enabled_attempts(hosts, attempts).where(F.col("session_ok"))
    archive = F.concat(F.col("host"), F.lit("_"), F.date_format(utc_date(F.col("run_at")), "yyyyMMdd"), F.lit(".cfg"))
    loopback = (F.col("ip").isin(*loopback_ips) if loopback_ips else F.lit(False))
    return done.select("run_id", "line_no", "host", "ip", archive.alias("archive_name"),
                       F.coalesce(loopback, F.lit(False)).alias("use_loopback"))


def host_history(hosts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per enabled host line, its record across all runs (hosts without attempts included)."""
    tried = enabled_attempts(hosts, attempts)
    per_host = tried.groupBy("line_no").agg(
        F.count_distinct("run_id").alias("runs_attempted"),
        F.count_distinct(F.when(F.col("session_ok"), F.col("run_id"))).alias("runs_succeeded"),
        F.count_distinct(F.when(F.col("check_failed"), F.col("run_id"))).alias("runs_check_failed"),
        F.max(F.when(F.col("session_ok"), F.col("run_at"))).alias("last_success_at"))
    enabled = hosts.where(F.col("enabled")).select("line_no", "list_name", "host", "ip")
    joined = enabled.join(per_host, "line_no", "left")
    return joined.select(
        "line_no", "list_name", "host", "ip",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("runs_attempted", "runs_succeeded", "runs_check_failed")],
        "last_success_at")


def address_conflicts(hosts: DataFrame) -> DataFrame:
    """Addresses given on two or more host lines, with their host names."""
    return (hosts.where(F.col("ip").isNotNull())
            .groupBy("ip")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.array_sort(F.collect_set("host")).alias("hosts"),
                 F.count_if(F.col("flag") == F.lit(ENABLED_FLAG)).alias("enabled_lines"))
            .where(F.col("lines") >= 2))


def address_lines(ip_lines: DataFrame) -> DataFrame:
    """Address list lines trimmed of white space, blank ones dropped: ``list_name, line_no, ip``."""
    return (ip_lines.select("list_name", "line_no", trim_ws(F.col("line")).alias("ip"))
            .where(F.col("ip") != F.lit("")))


def list_counts(ip_lines: DataFrame) -> DataFrame:
    """Devices per address list, with distinct addresses and repeated lines."""
    return (address_lines(ip_lines).groupBy("list_name")
            .agg(F.count(F.lit(1)).alias("device_count"),
                 F.count_distinct("ip").alias("distinct_addresses"))
            .withColumn("repeated_lines", F.col("device_count") - F.col("distinct_addresses")))


def transcript_lines(transcripts: DataFrame) -> DataFrame:
    """Lines 2 and 3 (0-based) of each transcript after stripping ``b`` from both ends."""
    stripped = F.btrim("transcript", F.lit("b"))
    pieces = F.split(stripped, "\r\n", -1)
    return transcripts.select(
        "capture_id", "ip", "captured_at",
        F.try_element_at(pieces, F.lit(3)).alias("third_line"),
        F.try_element_at(pieces, F.lit(4)).alias("fourth_line"))


def latest_serial(ip_lines: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Per listed address: its lists, capture count and lines of the latest capture."""
    addresses = address_lines(ip_lines).groupBy("ip").agg(
        F.array_sort(F.collect_set("list_name")).alias("list_names"))
    latest = F.max_by(F.struct("captured_at", "third_line", "fourth_line"),
                      F.struct("captured_at", "capture_id"))
    captures = transcript_lines(transcripts).groupBy("ip").agg(
        F.count(F.lit(1)).alias("captures"), latest.alias("latest"))
    joined = addresses.join(captures, "ip", "left")
    return joined.select(
        "ip", "list_names", F.coalesce(F.col("captures"), F.lit(0)).alias("captures"),
        F.col("latest.captured_at").alias("latest_captured_at"),
        F.col("latest.third_line").alias("third_line"),
        F.col("latest.fourth_line").alias("fourth_line"))


def failure_streaks(hosts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per enabled host line: longest and current run of nightly runs without a successful session.

    Runs are numbered in time order (then run id) over every run in the
    attempts; a run counts as failed for a host unless it logged a successful
    session for it, a missing attempt included.  Streaks are the gaps between
    a host's successful runs, so no host x run grid is built: the window holds
    one row per successful run of one host.
    """
    runs = attempts.groupBy("run_id").agg(F.max("run_at").alias("run_at"))
    numbered = runs.select("run_id", F.row_number().over(
        Window.orderBy("run_at", "run_id")).alias("seq"))
    total = runs.count()
    ok = (enabled_attempts(hosts, attempts).where(F.col("session_ok"))
          .select("line_no", "run_id", "run_at")
          .join(numbered, "run_id"))
    gap = F.col("seq") - F.coalesce(F.lag("seq").over(Window.partitionBy("line_no").orderBy("seq")),
                                     F.lit(0)) - F.lit(1)
    per_host = (ok.withColumn("gap", gap)
                .groupBy("line_no")
                .agg(F.max("gap").alias("longest_gap"), F.max("seq").alias("last_seq"),
                     F.max("run_at").alias("last_success_at"),
                     F.count(F.lit(1)).alias("runs_succeeded")))
    enabled = hosts.where(F.col("enabled")).select("line_no", "host", "ip")
    joined = enabled.join(per_host, "line_no", "left")
    trailing = F.lit(total) - F.coalesce(F.col("last_seq"), F.lit(0))
    return joined.select(
        "line_no", "host", "ip", F.lit(total).cast("bigint").alias("runs"),
        F.coalesce(F.col("runs_succeeded"), F.lit(0)).cast("bigint").alias("runs_succeeded"),
        F.greatest(F.coalesce(F.col("longest_gap"), F.lit(0)), trailing).cast("bigint")
        .alias("longest_failure_streak"),
        trailing.cast("bigint").alias("current_failure_streak"),
        "last_success_at")
