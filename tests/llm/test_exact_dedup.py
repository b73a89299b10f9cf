from __future__ import annotations

import hashlib
import re

from storeline.llm.exact_dedup import exact_duplicates


def brute(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = min(known) if known else None
        kept = False
        for i in sorted(ids, key=lambda x: (x is None, x or 0)):
            out.append((i, keep, len(ids), not kept, hashlib.sha256(text.encode()).hexdigest()))
            kept = True
    return sorted(out, key=repr)


def test_groups_equal_brute_force(spark):
    rows = [(i, f"copy {i % 7}" if i % 3 else "hot  text", i) for i in range(400)]
    rows += [(500, None, 0), (501, "", 0), (502, " ", 0), (503, "\t\n", 0), (504, "a b", 0),
             (505, "a b", 0), (3, "hot text", 0), (None, "hot\ntext", 0), (None, "alone", 0),
             (506, "x" * 300_000, 0), (507, "x" * 300_000, 0), (508, "x" * 299_999 + "y", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id long").repartition(5)
    assert sorted((tuple(r) for r in exact_duplicates(docs).collect()), key=repr) == brute(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).collect() == []
