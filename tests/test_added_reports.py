"""Added reports checked against brute-force Python over rows built here.

All names, addresses and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

from storeline.operators import inventory as INV
from storeline.operators import sales as S
from storeline.operators import wlan as W

from .helpers import plain_rows, rows_of

T0 = dt.datetime(2025, 4, 1, 22, 0, 0)
WALK_SCHEMA = "poll_id bigint, controller string, polled_at timestamp, metric string, pos bigint, value string"


def brute_flapping(polls):
    """polls: list of (poll_id, at, {name: status}) for one controller."""
    out = {}
    last = {}
    for poll_id, at, aps in sorted(polls, key=lambda p: (p[1], p[0])):
        for name, status in aps.items():
            offline = status == "2"
            key = (name, at.date())
            seen, down, changes = out.get(key, (0, 0, 0))
            changed = name in last and last[name] != offline
            out[key] = (seen + 1, down + offline, changes + changed)
            last[name] = offline
    return [("c1", name, day, *v) for (name, day), v in out.items()]


def test_flapping_matches_brute_force(spark):
    rng = random.Random(7)
    polls, rows = [], []
    for p in range(40):
        at = T0 + dt.timedelta(minutes=10 * p)
        aps = {n: rng.choice(["1", "2", "2", "3", ""]) for n in ("a", "b", "c") if rng.random() < 0.8}
        polls.append((100 + p, at, aps))
        for pos, (name, status) in enumerate(aps.items()):
            rows += [(100 + p, "c1", at, "name", pos, name), (100 + p, "c1", at, "status", pos, status)]
    rows += rows[:7]  # repeated rows count once
    rng.shuffle(rows)
    got = W.flapping(spark.createDataFrame(rows, WALK_SCHEMA))
    assert rows_of(got) == plain_rows(brute_flapping(polls))


def brute_streaks(runs, successes, lines):
    """runs: ordered run ids; successes: {line_no: set(run ids)}."""
    out = []
    for line in lines:
        flags = [run in successes.get(line, set()) for run in runs]
        longest = max((len(list(g)) for ok, g in itertools.groupby(flags) if not ok), default=0)
        current = len(list(itertools.takewhile(lambda ok: not ok, reversed(flags))))
        out.append((line, longest, current, sum(flags)))
    return out


def test_failure_streaks_match_brute_force(spark):
    rng = random.Random(11)
    hosts = INV.parse_host_lines(spark.createDataFrame(
        [(i, "core", f"h{i} 10.0.0.{i} Y") for i in range(1, 7)] + [(7, "core", "h7 10.0.0.7 N")],
        "line_no bigint, list_name string, line string"))
    runs = list(range(1, 13))
    rows, successes = [], {}
    for run in runs:
        at = T0 + dt.timedelta(days=run)
        for line in range(1, 8):
            if line == 6 or rng.random() < 0.15:
                continue  # host 6 never tried; some attempts are missing
            ok = rng.choice([True, True, False, None])
            rows.append((run, at, line, "1 received, 0% packet loss", ok))
            if ok and line != 7:
                successes.setdefault(line, set()).add(run)
    attempts = spark.createDataFrame(
        rows, "run_id bigint, run_at timestamp, line_no bigint, ping_output string, session_ok boolean")
    got = INV.failure_streaks(hosts, attempts).select(
        "line_no", "longest_failure_streak", "current_failure_streak", "runs_succeeded")
    assert rows_of(got) == plain_rows(brute_streaks(runs, successes, range(1, 7)))


def test_store_member_overlap_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(f"r{i}", rng.choice(["2025-01-01", "2025-01-02"]), rng.choice(["M1", "M2", "M3", "0", "M1 "]),
             rng.choice(["1001", "1002", "1003"])) for i in range(200)]
    sales = spark.createDataFrame(rows, "row_key string, sale_day string, member_no string, spend_store string")
    stores_of = {}
    for _, day, member, store in rows:
        stores_of.setdefault((day, member), set()).add(store)
    expected = {}
    for (day, member), stores in stores_of.items():
        for store in stores:
            members, cross = expected.get((day, store), (0, 0))
            expected[(day, store)] = (members + 1, cross + (len(stores) >= 2))
    want = [(day, store, m, c, c / m) for (day, store), (m, c) in expected.items()]
    assert rows_of(S.store_member_overlap(sales)) == plain_rows(want)


def test_member_visit_gaps_match_brute_force(spark):
    rng = random.Random(5)
    days = ["2025-01-01", "2025-01-03", "2025-01-10", "2025-02-01", "0", "2025-3-1 9", "2025-02-30"]
    rows = [(f"r{i}", rng.choice(days), rng.choice(["M1", "M2", "0", "M3 "])) for i in range(120)]
    sales = spark.createDataFrame(rows, "row_key string, sale_day string, member_no string")
    by_member = {}
    for _, day, member in rows:
        try:
            d = dt.date.fromisoformat(day) if len(day) == 10 else None
        except ValueError:
            d = None
        by_member.setdefault(member, set())
        if d:
            by_member[member].add(d)
    want = []
    for member, dates in by_member.items():
        if not dates:
            continue
        ordered = sorted(dates)
        gaps = [(b - a).days for a, b in zip(ordered, ordered[1:])]
        want.append((member, len(ordered), ordered[0], ordered[-1], max(gaps, default=0)))
    assert rows_of(S.member_visit_gaps(sales)) == plain_rows(want)
