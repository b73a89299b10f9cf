"""Access-point, inventory and controller rules on rows built here.

All names, addresses and MACs below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from storeline.operators import controller as CT
from storeline.operators import inventory as INV
from storeline.operators import wlan as W

from .helpers import plain_rows, rows_of

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)

SITES = [(0, "alpha", "n_a", "n_a_"), (1, "beta", "n_b-x", "n_b-x_"), (2, "gamma", "n_b-y", "n_b-y_")]
SITES_SCHEMA = "site_order int, site string, match_prefix string, strip_text string"
WALK_SCHEMA = "poll_id bigint, controller string, polled_at timestamp, metric string, pos bigint, value string"


def walk_rows(poll_id, names, statuses, at=T0, controller="c1"):
    rows = [(poll_id, controller, at, "name", i, n) for i, n in enumerate(names)]
    rows += [(poll_id, controller, at, "status", i, s) for i, s in enumerate(statuses)]
    return rows


def test_site_status_walk_order_prefixes_and_empty_sites(spark):
    names = ["n_a_9", "n_a_1", "n_ab2", "nXa_3", "n_b-x_4", "n_b-x_5"]
    rows = walk_rows(1, names, ["2", "2", "2", "2", "3"])
    walk = spark.createDataFrame(rows + rows[:3], WALK_SCHEMA)  # repeated rows count once
    sites = spark.createDataFrame(SITES, SITES_SCHEMA)
    got = W.site_status(walk, sites).select("site", "online", "offline", "offline_aps")
    assert rows_of(got) == plain_rows([("alpha", 0, 3, "9,1,n_ab2"), ("beta", 2, 0, ""), ("gamma", 0, 0, "")])


def test_underscore_in_prefix_is_literal(spark):
    walk = spark.createDataFrame(walk_rows(1, ["nXa_1", "n_a_2"], ["2", "2"]), WALK_SCHEMA)
    sites = spark.createDataFrame(SITES, SITES_SCHEMA)
    rows = W.ap_status_rows(walk, sites).select("ap_name", "sites", "offline")
    assert rows_of(rows) == plain_rows([("nXa_1", [], True), ("n_a_2", ["alpha"], True)])


def test_online_plus_offline_is_site_size(spark):
    walk = spark.createDataFrame(walk_rows(1, ["n_a_1", "n_a_2", "n_a_3"], ["1", "2", ""]), WALK_SCHEMA)
    sites = spark.createDataFrame(SITES, SITES_SCHEMA)
    alpha = W.site_status(walk, sites).where("site = 'alpha'").collect()[0]
    assert (alpha["online"], alpha["offline"]) == (2, 1)


def test_offline_episodes_break_on_online_and_absent_polls(spark):
    polls = []
    states = [["2"], ["2"], ["1"], ["2"], None, ["2"], ["2"]]  # None: AP absent from the poll
    for i, st in enumerate(states):
        at = T0 + dt.timedelta(minutes=10 * i)
        if st is None:
            polls += walk_rows(100 + i, ["other"], ["1"], at)
        else:
            polls += walk_rows(100 + i, ["ap"], st, at)
    # delivered out of order
    walk = spark.createDataFrame(list(reversed(polls)), WALK_SCHEMA)
    got = W.offline_episodes(walk).where("ap_name = 'ap'").select("started_at", "ended_at", "polls")
    m = dt.timedelta(minutes=10)
    assert rows_of(got) == plain_rows([(T0, T0 + m, 2), (T0 + 3 * m, T0 + 3 * m, 1), (T0 + 5 * m, T0 + 6 * m, 2)])


def test_alerts_send_each_recipient_its_sites_in_order(spark):
    walk = spark.createDataFrame(walk_rows(1, ["n_a_1", "n_b-x_2"], ["2", "1"]), WALK_SCHEMA)
    sites = spark.createDataFrame(SITES, SITES_SCHEMA)
    recipients = spark.createDataFrame(
        [("duty", "beta"), ("duty", "alpha"), ("desk", None), ("desk", None), ("desk", "beta")],
        "recipient string, site string")
    alerts = {r["recipient"]: r for r in W.status_alerts(W.site_status(walk, sites), recipients, sites).collect()}
    assert alerts["duty"]["sites"] == ["alpha", "beta"]
    assert alerts["desk"]["sites"] == ["alpha", "beta", "gamma"]
    content = alerts["duty"]["content"]
    assert content.count("2024-01-01 00:00:00") == 1
    assert "alpha: online 0, offline 1, offline APs: 1" in content


HOSTS_SCHEMA = "line_no bigint, list_name string, line string"


def test_host_line_parsing(spark):
    lines = spark.createDataFrame([
        (1, "l", "\th1   10.0.0.1 \t Y\r"), (2, "l", "h2 10.0.0.2"), (3, "l", "h3 10.0.0.3 y"),
        (4, "l", "   "), (5, "l", "h5 999.1.1.1 Y extra"), (6, "l", "h6 x1.2.3.4 Y"),
        (7, "l", "h7 1.2.3 Y"), (8, "l", "h8 1.2.3.4x Y"), (9, "l", "h9")], HOSTS_SCHEMA)
    got = INV.parse_host_lines(lines).select("line_no", "host", "ip", "flag", "enabled", "ip_ok")
    assert rows_of(got) == plain_rows([
        (1, "h1", "10.0.0.1", "Y", True, True), (2, "h2", "10.0.0.2", None, False, True),
        (3, "h3", "10.0.0.3", "y", False, True), (5, "h5", "999.1.1.1", "Y", True, True),
        (6, "h6", "x1.2.3.4", "Y", True, False), (7, "h7", "1.2.3", "Y", True, False),
        (8, "h8", "1.2.3.4x", "Y", True, True), (9, "h9", None, None, False, False)])


ATTEMPTS_SCHEMA = "run_id bigint, run_at timestamp, line_no bigint, ping_output string, session_ok boolean"
OK_PING = "1 packets transmitted, 1 received, 0% packet loss"
LOST_PING = "1 packets transmitted, 0 received, 100% packet loss"


def test_backup_summary_lists_step_outcomes_in_inventory_order(spark):
    hosts = INV.parse_host_lines(spark.createDataFrame(
        [(1, "l", "h1 10.0.0.1 Y"), (2, "l", "h2 10.0.0.2 Y"), (3, "l", "h3 bad Y"), (4, "l", "h4 10.0.0.4")],
        HOSTS_SCHEMA))
    attempts = spark.createDataFrame([
        (1, T0, 3, None, False), (1, T0, 1, OK_PING, True), (1, T0, 2, LOST_PING, True),
        (1, T0, 2, LOST_PING, True), (1, T0, 4, OK_PING, True)], ATTEMPTS_SCHEMA)
    got = INV.run_summary(hosts, attempts).collect()[0]
    assert (got["succeeded"], got["failed"], got["n_succeeded"], got["n_failed"]) == (
        "h1,h2", "h2,h3,h3", 2, 3)
    outcomes = {r["line_no"]: r["outcome"] for r in INV.attempt_outcomes(hosts, attempts).collect()}
    assert outcomes == {1: "succeeded", 2: "unreachable", 3: "check_failed"}


def test_whitelist_entries(spark):
    lines = spark.createDataFrame([(1, "aa\tnote"), (2, "bb\r"), (3, ""), (4, " AA-BB\tx"), (5, "aa")],
                                  "line_no bigint, line string")
    assert rows_of(CT.whitelist_entries(lines)) == plain_rows([(1, "aa"), (2, "bb"), (4, "AA-BB"), (5, "aa")])
    assert rows_of(CT.whitelist_duplicates(lines)) == [("aa", 2, 1, 5)]


def test_auth_report_outcomes(spark):
    lines = spark.createDataFrame([(1, "aa"), (2, "bb"), (3, "cc")], "line_no bigint, line string")
    responses = spark.createDataFrame([
        (1, 1, T0, 200), (1, 2, T0, 500), (1, 2, T0 + dt.timedelta(seconds=5), 200), (2, 1, T0, 403)],
        "run_id bigint, line_no bigint, responded_at timestamp, http_status int")
    got = CT.auth_report(lines, responses).select("run_id", "line_no", "outcome", "minutes")
    assert rows_of(got) == plain_rows([
        (1, 1, "granted", 1440), (1, 2, "granted", 1440), (1, 3, "no_response", None),
        (2, 1, "failed", None), (2, 2, "no_response", None), (2, 3, "no_response", None)])


def test_first_radio_mac(spark):
    body = json.dumps({"meta": {"rc": "ok"}, "data": [
        {"mac": "m0", "vap_table": [{"ap_mac": "first"}, {"ap_mac": "second"}]},
        {"mac": "m1"},
        {"mac": "m2", "vap_table": []},
        {"mac": "m3", "vap_table": [{}, {"ap_mac": "only-second"}]},
        {"mac": "m4", "vap_table": [{"ap_mac": None}]}]})
    payloads = spark.createDataFrame([(1, T0, body), (2, T0, '{"data":[{"mac":"x"'), (3, T0, "not json")],
                                     "payload_id bigint, fetched_at timestamp, body string")
    parsed = CT.parse_payloads(payloads)
    assert rows_of(CT.restart_targets(parsed)) == [(1, 0, "first")]
    assert sorted(r["payload_id"] for r in CT.payload_quarantine(parsed).collect()) == [2, 3]
    radios = {r["mac"]: r["radio_count"] for r in CT.devices(parsed).collect()}
    assert radios == {"m0": 2, "m1": None, "m2": 0, "m3": 2, "m4": 1}


def test_transcript_lines(spark):
    crlf = "\r\n"
    df = spark.createDataFrame([
        (1, "a", T0, crlf.join(["l0", "l1", "l2", "l3b"])),
        (2, "a", T0, crlf.join(["l0", "l1", "l2", "l3b", "l4"])),
        (3, "a", T0, "bbl0" + crlf + "l1"),
        (4, "a", T0, "")], "capture_id bigint, ip string, captured_at timestamp, transcript string")
    got = INV.transcript_lines(df).select("capture_id", "third_line", "fourth_line")
    assert rows_of(got) == plain_rows([(1, "l2", "l3"), (2, "l2", "l3b"), (3, None, None), (4, None, None)])
