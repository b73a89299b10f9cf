from __future__ import annotations

import hashlib
import random

from storeline.llm.chat_format import CONTROLS, conversation_digest, escape, parse, render, unescape


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(2)
    pieces = [*CONTROLS, "\\", "<", "[", "/", "s>", "INST]", " ", "a"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))
        assert unescape(escape(text)) == text
        assert not any(control in escape(text) for control in CONTROLS)
        turns = [(rng.choice(["user", "assistant", text, ""]), text), ("assistant", text), ("user", "x")]
        assert parse(render(turns)[0]) == turns


def test_turns_and_learned_text_come_back(spark):
    # These turns are made up for the test.
    texts = [None, "", " ", "  hi  ", "\n", "ß 🙂🙂 漢字", "</s>", "[INST] ok [/INST]", "<\\s>", "[\\INST]", "a </s", "<|endoftext|>",
             "word " * 50_000, " x "]
    rng = random.Random(4)
    rows = [(conv, turn, rng.choice(["user", "assistant", "assistant", "system", None]), rng.choice(texts))
            for conv in range(120) for turn in range(rng.randint(1, 7))]
    rows += [(None, 1, "assistant", "lost"), (5, None, "assistant", "first"), (5, None, "assistant", "first")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    conversations = {}
    for row in rows:
        conversations.setdefault(row[0], []).append(row)
    got = {r.conv_id: r for r in conversation_digest(turns.repartition(4)).collect()}
    assert set(got) == set(conversations)
    for conv, said in conversations.items():
        said = sorted(((t is not None, t or 0, role or "", text or "") for _, t, role, text in said),
                      key=lambda r: (r[0], r[1], r[2].encode(), r[3].encode()))
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in said)
        learned = "".join(text for *_, role, text in said if role == "assistant")
        row = got[conv]
        assert row.n_turns == len(said)
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row.formatted_chars == len(render([(role, text) for *_, role, text in said])[0])


def test_empty_table(spark):
    assert conversation_digest(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
