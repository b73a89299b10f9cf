from __future__ import annotations

import random
import re

from storeline.llm.decontamination import EDITS, find_leaks, without_leaks


def edit_distance_inside(item, text):
    row = [0] * (len(text) + 1)
    for k, word in enumerate(item, 1):
        new = [k]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


def words(text):
    return re.findall(r"[a-z0-9]+", (text or "").lower())


def test_planted_and_edited_items_are_found_and_nothing_else(spark):
    rng = random.Random(11)
    vocabulary = [f"{a}{b}" for a in "the of un ra ki mo".split() for b in "na so ti lu be or st".split()]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [prose(rng.choice([8, 13, 20, 36, 60])) for _ in range(60)]
    rows, planted = [], set()
    for doc_id in range(300):
        text = prose(rng.choice([0, 5, 100, 900]))
        if doc_id % 3 == 0:
            number = rng.randrange(len(items))
            copy = list(items[number])
            for _ in range(rng.randint(0, int(EDITS * len(copy)))):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], ["changed"], [copy[at], "added"]])
            place = rng.choice([0, len(text), rng.randint(0, len(text))])
            text[place:place] = copy
        rows.append((doc_id, rng.choice([" ", ", ", "\n"]).join(text).upper() if doc_id % 2 else " ".join(text)))
    rows += [(400, None), (401, ""), (None, " ".join(items[0])), (402, "x " * 200_000 + " ".join(items[1]))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, leaks string").repartition(3)
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)] + [(90, None), (91, "?!")],
                                      "item_id long, text string")
    expected = {(doc_id, k, edits) for doc_id, text in rows[:-1] for k, item in enumerate(items)
                if (edits := edit_distance_inside(item, words(text))) <= int(EDITS * len(item))}
    expected.add((402, 1, 0))
    found = {(r.doc_id, r.item_id, r.edits) for r in find_leaks(docs, benchmark).collect()}
    assert found <= expected
    assert len(found) >= 0.97 * len(expected)
    assert {x for x in expected if x[2] == 0} <= found
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    leaking = {x[0] for x in found}
    assert sorted(map(repr, (r.doc_id for r in clean.collect()))) == sorted(
        repr(r[0]) for r in rows if r[0] not in leaking)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, benchmark).collect() == []
    assert without_leaks(docs, benchmark).count() == 1
    assert find_leaks(docs.limit(0), spark.createDataFrame([(1, "a b")], "item_id long, text string")).collect() == []
