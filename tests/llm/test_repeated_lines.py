from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from storeline.llm.repeated_lines import _later_copies, _repeated_lines, without_copied_lines


def brute(rows, least):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        lines = text.split("\n") if text is not None else []
        visible = [(k, x.strip(" ")) for k, x in enumerate(lines) if x.strip(" ")]
        copied = {n for n, (_, x) in enumerate(visible)
                  if (len(x.split()) >= 50 or len(x) >= 300) and (x in seen or x in [y for _, y in visible[:n]])}
        seen.update(x for _, x in visible)
        for n in range(len(visible) - least + 1):
            run = tuple(x for _, x in visible[n:n + least])
            if run in seen:
                copied.update(range(n, n + least))
            seen.add(run)
        gone, runs = set(), 0
        for n in sorted(copied):
            runs += n - 1 not in copied
            start = visible[n - 1][0] + 1 if n - 1 in copied else visible[n][0]
            gone.update(range(start, visible[n][0] + 1))
        kept = None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
        out.append((doc_id, kept, len(copied), runs))
    return sorted(out, key=repr)


@pytest.mark.parametrize("least", [1, 2, 3, 5])
def test_kept_text_equals_brute_force(spark, least):
    rng = random.Random(least)
    blocks = [[f"line {rng.randint(0, 60)}" for _ in range(rng.randint(1, 9))] for _ in range(12)]
    rows = []
    for doc_id in range(150):
        lines = []
        for _ in range(rng.randint(0, 5)):
            lines += rng.choice([rng.choice(blocks), [f"own {rng.random()}"], ["", " "], ["hot"] * rng.randint(1, 4)])
        rows.append((doc_id, "\n".join(lines)))
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, rows[5][1]), (None, "\n".join(blocks[0])), (-1, "a\n" * 3000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string").repartition(3)
    got = [(r.row.doc_id, r.text, r.n_copied, r.n_runs) for r in without_copied_lines(docs, least).collect()]
    assert sorted(got, key=repr) == brute(rows, least)


@pytest.mark.parametrize("least", [2, 3])
def test_passages_of_one_line_equal_brute_force(spark, least):
    rng = random.Random(least)
    passages = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(n)) for n in (10, 49, 50, 51, 400)]
    passages += ["語" * 299, "語" * 300, "w" * 250 + " v" * 20]
    rows = [(k, "\n".join(rng.choice([*passages, f"own {rng.random()}", "", "short"]) for _ in range(rng.randint(1, 4))))
            for k in range(120)]
    rows += [(200, passages[4]), (201, f" {passages[4]} "), (None, passages[4]), (-1, f"{passages[3]}\nown\n{passages[3]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.row.doc_id: (r.row.doc_id, r.text, r.n_copied, r.n_runs) for r in without_copied_lines(docs, least).collect()}
    assert sorted(got.values(), key=repr) == brute(rows, least)
    assert got[200][1] == got[201][1] == got[None][1] == ""


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (2, "x\na\nb")], "doc_id long, text string")
    assert sorted(r.text for r in without_copied_lines(docs).collect()) == ["a\nb", "a\nb", "x"]
    assert without_copied_lines(docs.limit(0)).collect() == []


def test_runs_are_followed_to_their_end(spark):
    shared = [f"line {k}" for k in range(21)]
    rows = [(1, "\n".join(["first", *shared])), (2, "\n".join([*shared, "own"])), (3, "\n".join(shared[5:12]))]
    texts = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_hash", F.xxhash64("text"))
    found = _later_copies(_repeated_lines(texts), least=2).collect()
    longest = {k: max((r.reach - r.n for r in found if r.doc_id == k), default=0) for k in (1, 2, 3)}
    # The greatest power of two that fits into 21 and into 7 lines.
    assert longest == {1: 0, 2: 16, 3: 4}
    assert {k: max(r.reach for r in found if r.doc_id == k) for k in (2, 3)} == {2: 21, 3: 7}
