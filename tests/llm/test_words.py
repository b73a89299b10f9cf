from __future__ import annotations

import random
import re

import pyarrow as pa

from storeline.llm import words


def test_equal_words_have_equal_hashes(monkeypatch):
    monkeypatch.setattr(words, "PIECE", 64)
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab AB\t\n,\x00ñ") for _ in range(rng.choice([0, 3, 30, 500]))) for _ in range(300)]
    texts += [None, "", " ", "x" * 1000, "x" * 1000 + " y"]
    hashes, names = [], []
    array = pa.array(["skipped", *texts])[1:]
    for first, found, counts in words.word_hashes(array, words.SPACED):
        assert first == len(hashes)
        ends = counts.cumsum()
        hashes += [found[e - n:e].tolist() for n, e in zip(counts, ends)]
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        names.append(re.findall(r"[^\x20\x09-\x0D]+", lowered))
    assert [len(x) for x in hashes] == [len(x) for x in names]
    pairs = {(h, n) for hs, ns in zip(hashes, names) for h, n in zip(hs, ns)}
    assert len(pairs) == len({h for h, _ in pairs}) == len({n for _, n in pairs})
