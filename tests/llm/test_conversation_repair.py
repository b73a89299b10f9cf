from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from storeline.llm.conversation_repair import edited, repair_report, repaired

SOUND = re.compile(r"(s?(ua)+)?")
SPACES = " \t\n\x0b\x0c\r"


def brute_force(rows: list[tuple]) -> dict:
    """The report of one conversation's (turn, role, text) rows, by trying edits in order of cost."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(SPACES)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    # Whole audits leave the queue by cost and then by letters, so the first whole one is the best.
    queue, best = [(0, "", 0, "", ())], None
    while best is None:
        cost, audit, at, initials, turns = heapq.heappop(queue)
        if not any(SOUND.fullmatch(initials + rest) for rest in ("", "a", "ua")):
            continue
        if at == len(rows) and SOUND.fullmatch(initials):
            best = cost, audit, turns
            continue
        steps = [(5, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            steps.append((2, "D", at + 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 if faults[at] else 0
                steps += [(more, "K", at + 1, role, text), (1 + more, "R", at + 1, "user", text), (1 + more, "R", at + 1, "assistant", text)]
        for price, edit, to, role, text in steps:
            said = () if role is None else (f"{role}:{text}",)
            heapq.heappush(queue, (cost + price, audit + edit, to, initials + (role or "")[:1], turns + said))
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": best[0], "audit": best[1],
            "repaired_sha256": hashlib.sha256("\n".join(best[2]).encode()).hexdigest(), "said": list(best[2])}


def conversations(seed: int, n: int) -> dict:
    # These turns are made up for the test.
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?\n", "and then", "", " \t", None, "漢字。", "ok. ", "It is late.", "Go on.", "so?", "x" * 3000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    return {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 7))]
            for i in range(n)}


@pytest.mark.parametrize("block_rows", [2, 1 << 14])
def test_cheapest_edits_equal_brute_force(spark, block_rows):
    rows = conversations(6, 250)
    turns = spark.createDataFrame([(k, *r, 1) for k, v in rows.items() for r in v],
                                  "conv_id long, turn long, role string, text string, number int").repartition(5)
    got = {r.conv_id: r.asDict() for r in repair_report(turns, block_rows=block_rows).collect()}
    said = {}
    for r in sorted(repaired(edited(turns, block_rows)).collect(), key=lambda r: (r.number, r.part)):
        said.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert set(got) == set(rows)
    for k, v in rows.items():
        expected = brute_force(v)
        assert said.get(k, []) == expected.pop("said")
        assert got[k] == {"conv_id": k} | expected, v


def test_blocks_of_one_long_conversation_agree(spark):
    # These turns are made up for the test.
    rng = random.Random(1)
    rows = [(1, i, rng.choice(["user", "assistant"]), rng.choice([f"{i}.", f"{i}.", f"{i}", "again."])) for i in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert repair_report(turns, block_rows=100).collect() == repair_report(turns).collect()


def test_conversations_without_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(none).collect() == []
    known = spark.createDataFrame([(3,), (3,), (None,)], "conv_id long")
    got = repair_report(none, known).collect()
    assert {r.conv_id for r in got} == {3, None} and len(got) == 2
    assert all(tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) for r in got)
