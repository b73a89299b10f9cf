"""Jobs over captured controller walks: site availability, alerts and AP history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.operators import wlan as W
from storeline.session import run_dir
from storeline.sources import store
from storeline.sources.tables import read_table


def _walk(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ap_walk")


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ap_sites")


def ap_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed table of every access point in every poll, written once."""
    root = f"{run_dir(spark, 'ap_status_rows')}/rows"
    store.replace(W.ap_status_rows(_walk(spark, data_dir), _sites(spark, data_dir)), root)
    return store.read_current(spark, root)


def ap_site_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll and site: online, offline and the offline list."""
    return W.site_status(_walk(spark, data_dir), _sites(spark, data_dir))


def ap_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of alert messages to send, one per poll and recipient."""
    sites = _sites(spark, data_dir)
    status = W.site_status(_walk(spark, data_dir), sites)
    return W.status_alerts(status, read_table(spark, data_dir, "alert_recipients"), sites)


def ap_availability_by_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.availability_by_ap(_walk(spark, data_dir))


def ap_offline_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.offline_episodes(_walk(spark, data_dir))


def site_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.site_daily_availability(W.site_status(_walk(spark, data_dir), _sites(spark, data_dir)))


def poll_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.poll_integrity(_walk(spark, data_dir), _sites(spark, data_dir))


def ap_flapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per access point and day: polls seen, offline polls and state changes."""
    return W.flapping(_walk(spark, data_dir))
