"""Token ids of texts from a tokenizer file, each distinct word encoded once for many texts."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A Spark task has one core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

TOKENIZER_FILE = "byte_bpe_50k.json"
# Bytes of text that are encoded together; a longer text comes alone.
TOGETHER = 1 << 22
# Words that go through the tokenizer as one text; it takes many times a text's size in memory.
WORDS_IN_TEXT = 1 << 15

# A byte-level BPE tokenizer splits a text before each space that a visible
# character follows, so the parts can be encoded one by one.
_PARTS = re.compile(r" (?=\S)")
# A space that none follows: there, parts are not simply what lies between spaces.
_NOT_VISIBLE = r"([\s\x0B\x1C-\x1F\x{85}\p{Z}]|$)"
_LOOSE_SPACE = f" {_NOT_VISIBLE}"
SPACE = "Ġ"  # how byte-level vocabularies write a space


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the byte-level one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, content: str):
        spec, self.tokenizer = json.loads(content), Tokenizer.from_str(content)
        splits = spec.get("pre_tokenizer") or {}
        self.by_word = (splits.get("type") == "ByteLevel" and splits.get("use_regex", True)
                        and not splits.get("add_prefix_space") and not spec.get("normalizer")
                        and not any(x["content"].isalpha() or " " in x["content"] or x["lstrip"] or x["rstrip"]
                                    for x in spec["added_tokens"]))
        vocabulary = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_word[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text, in order."""
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            end = max(int(np.searchsorted(sizes, before + TOGETHER, "right")), start + 1)
            yield from self._encode(texts.slice(start, end - start))
            start = end

    def _encode(self, texts: pa.Array) -> Iterator[bytes]:
        if not self.by_word:
            yield from (np.array(ids, "<u4").tobytes() for ids in self._each(texts.to_pylist()))
            return
        parts = pc.split_pattern(texts, " ")
        loose = np.flatnonzero(pc.match_substring_regex(texts, _LOOSE_SPACE))
        if len(loose):
            order = np.arange(len(texts))
            order[loose] = len(texts) + np.arange(len(loose))
            own = pa.array([_PARTS.split(text) for text in texts.take(pa.array(loose)).to_pylist()], parts.type)
            parts = pa.concat_arrays([parts, own]).take(pa.array(order))
        words = parts.flatten().dictionary_encode()
        ends = np.cumsum(parts.value_lengths().to_numpy())
        firsts = np.append(0, ends[:-1])
        # What a text begins with has no space before it, so it is no word like the others.
        ids, lengths = self._ids(words.dictionary, parts.flatten().take(pa.array(firsts)).to_pylist())
        which = words.indices.to_numpy().copy()
        which[firsts] = len(words.dictionary) + np.arange(len(texts))
        n_ids = lengths[which]
        until = np.cumsum(n_ids)
        found = ids[np.repeat((np.cumsum(lengths) - lengths)[which] - until + n_ids, n_ids) + np.arange(until[-1])].tobytes()
        edges = 4 * np.append(0, until[ends - 1])
        yield from (found[a:b] for a, b in zip(edges.tolist(), edges[1:].tolist()))

    def _each(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids(self, words: pa.Array, firsts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words``, each after a space, and then of ``firsts``; and how many ids each has."""
        # Many words go through the tokenizer as one text, in which each begins with its space.
        odd = pc.match_substring_regex(words, f" |^{_NOT_VISIBLE}")
        loose = np.flatnonzero(odd)
        alone = self._each([f" {word}" for word in words.filter(odd).to_pylist()])
        plain = pc.if_else(odd, ".", words)
        edges = pa.array([*range(0, len(plain), WORDS_IN_TEXT), len(plain)], pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(edges, plain), " ")
        ids = np.concatenate([np.array(self._each([f" {text}"])[0], "<u4") for text in texts.to_pylist()])
        starts = np.flatnonzero(self.begins_word[ids])
        if len(starts) != len(words):
            raise ValueError("the tokenizer does not split texts at spaces")
        pieces = np.split(ids, starts[loose])
        lengths = np.diff(np.append(starts, len(ids)))
        for n, (k, own) in enumerate(zip(loose, alone), 1):
            pieces[n] = np.append(np.array(own, "<u4"), pieces[n][lengths[k]:])
            lengths[k] = len(own)
        others = self._each(firsts)
        return (np.concatenate([*pieces, *(np.array(x, "<u4") for x in others)]),
                np.append(lengths, [len(x) for x in others]).astype(np.int64))


@lru_cache(maxsize=1)
def encoder(content: str) -> TextEncoder:
    """One encoder for each worker process, kept from task to task."""
    return TextEncoder(content)
