"""Jobs over the network inventory: host lists, backups, switch transcripts,
controller device lists and guest authorisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.operators import assets
from storeline.operators import controller as CT
from storeline.operators import inventory as INV
from storeline.session import run_dir
from storeline.sources import store
from storeline.sources.tables import read_table


def _hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return INV.parse_host_lines(read_table(spark, data_dir, "host_lines"))


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backup_attempts")


def host_inventory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed and validated host list lines."""
    return _hosts(spark, data_dir)


def switch_config_backup_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Per run: hosts whose backup steps succeeded and failed.

    Runs that the backup log at ``target`` (by default a new one) lacks are appended to it.
    """
    root = target or f"{run_dir(spark, 'backup_log')}/log"
    summary = INV.run_summary(_hosts(spark, data_dir), _attempts(spark, data_dir))
    store.append_new(summary, root, ["run_id"])
    return store.read_appended(spark, root, summary.schema)


def backup_attempt_outcomes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fact table of backup attempts; new ones are appended to the table at ``target`` (by default a new one)."""
    root = target or f"{run_dir(spark, 'backup_attempts')}/attempts"
    facts = INV.attempt_outcomes(_hosts(spark, data_dir), _attempts(spark, data_dir))
    store.append_new(facts, root, ["run_id", "line_no"])
    return store.read_appended(spark, root, facts.schema)


def backup_manifest(spark: SparkSession, data_dir: str, loopback_ips: list[str] | None = None) -> DataFrame:
    return INV.backup_manifest(_hosts(spark, data_dir), _attempts(spark, data_dir), loopback_ips)


def backup_host_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return INV.host_history(_hosts(spark, data_dir), _attempts(spark, data_dir)).drop("list_name")


def hosts_never_backed_up(spark: SparkSession, data_dir: str) -> DataFrame:
    history = INV.host_history(_hosts(spark, data_dir), _attempts(spark, data_dir))
    return (history.where("runs_succeeded = 0")
            .select("line_no", "list_name", "host", "ip", "runs_attempted"))


def backup_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enabled host: longest and current run of nightly runs without a successful backup."""
    return INV.failure_streaks(_hosts(spark, data_dir), _attempts(spark, data_dir))


def inventory_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return INV.address_conflicts(_hosts(spark, data_dir))


def address_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return INV.list_counts(read_table(spark, data_dir, "ip_lines"))


def switch_serial_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return INV.transcript_lines(read_table(spark, data_dir, "switch_transcripts"))


def switch_serial_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every switch serial number, stacked units included, with where and when it was seen."""
    return assets.serial_register(read_table(spark, data_dir, "switch_transcripts"))


def latest_serial_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return INV.latest_serial(read_table(spark, data_dir, "ip_lines"),
                             read_table(spark, data_dir, "switch_transcripts"))


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.parse_payloads(read_table(spark, data_dir, "device_payloads"))


def _quarantine_payloads(spark: SparkSession, parsed: DataFrame, job: str) -> None:
    store.append(CT.payload_quarantine(parsed), f"{run_dir(spark, job)}/quarantine")


def device_inventory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per device; unparseable payloads are written to a quarantine folder."""
    parsed = _payloads(spark, data_dir)
    _quarantine_payloads(spark, parsed, "device_inventory")
    return CT.devices(parsed)


def ap_restart_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart list: MAC of each device's first radio entry; bad payloads are reported."""
    parsed = _payloads(spark, data_dir)
    _quarantine_payloads(spark, parsed, "ap_restart_targets")
    return CT.restart_targets(parsed)


def latest_device_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.latest_devices(_payloads(spark, data_dir))


def device_reboot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reboot that the device lists show; unparseable payloads are written to a quarantine folder."""
    parsed = _payloads(spark, data_dir)
    _quarantine_payloads(spark, parsed, "device_reboot_history")
    return CT.reboots(parsed)


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.auth_report(read_table(spark, data_dir, "guest_whitelist"),
                          read_table(spark, data_dir, "auth_responses"))


def guest_whitelist_auth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir)


def guest_access_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unbroken periods in which each guest device was allowed on the network."""
    return CT.access_periods(guest_whitelist_auth_report(spark, data_dir))


def guest_auth_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.run_summary(_report(spark, data_dir))


def guest_whitelist_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.whitelist_duplicates(read_table(spark, data_dir, "guest_whitelist"))


def guest_access_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.access_history(_report(spark, data_dir))
