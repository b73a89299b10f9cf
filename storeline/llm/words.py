"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text that are hashed at once; bounds the working arrays.
PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WORD = 1 << 64


def byte_classes(separators: bytes) -> np.ndarray:
    """For each byte what it counts as in a word: A-Z as a-z, and 0 for what separates words."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    table[0] = 0 if 0 in separators else 255
    return table


# The white space that separates words, and the same with all ASCII punctuation.
SPACED = byte_classes(bytes([0x20, *range(0x09, 0x0E)]))
LETTERS_AND_DIGITS = byte_classes(bytes(k for k in range(128) if not chr(k).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _hash_piece(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte (two columns) and hash of each word in a piece of text; ``first`` marks where texts begin."""
    word = values != 0
    starts = word & first
    starts[1:] |= word[1:] & ~word[:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | first[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    # The hash of a word is a polynomial in its bytes, a difference of running
    # sums shifted back to the word's start; the base is odd, so it has an inverse.
    n = 1 << max(len(values), 2).bit_length()
    sums = np.cumsum(values * _powers(_BASE, n)[:len(values)], dtype=np.uint64)
    before = sums[starts] - values[starts] * _powers(_BASE, n)[starts]
    shifted = (sums[ends] - before) * _powers(pow(_BASE, -1, _WORD), n)[starts]
    return np.stack([starts, ends + 1], axis=1), mix(shifted + (ends - starts).astype(np.uint64))


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position on."""
    n = 1 << max(len(data), 2).bit_length()
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * _powers(_BASE, n)[:len(data)], dtype=np.uint64)])
    return mix((sums[width:] - sums[:-width]) * _powers(pow(_BASE, -1, _WORD), n)[:len(data) - width + 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins and the last one ends.  Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def word_hashes(texts: pa.Array, classes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of consecutive texts: the number of the first text, all their hashes, and the words of each text."""
    for first, hashes, counts, _ in word_places(texts, classes):
        yield first, hashes, counts


def word_places(texts: pa.Array, classes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """As :func:`word_hashes`, with the first and the end byte of each word in :func:`text_bytes`.

    Texts are taken together until they fill a piece; a longer text comes alone
    and is hashed in pieces that end between words.  Null texts have no words.
    """
    data, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(int(np.searchsorted(offsets, offsets[start] + PIECE, "right")) - 1, start + 1)
        at, stop, places, hashes = offsets[start], offsets[end], [], []
        while at < stop:
            cut = min(at + PIECE, stop)
            while cut < stop:
                gap = np.flatnonzero(classes[data[cut:cut + PIECE]] == 0)
                cut = cut + gap[0] if len(gap) else min(cut + PIECE, stop)
                if len(gap):
                    break
            values = classes[data[at:cut]]
            first = np.zeros(len(values), bool)
            inside = offsets[start:end + 1]
            first[inside[(inside >= at) & (inside < cut)] - at] = True
            places_here, hashes_here = _hash_piece(values, first)
            places.append(places_here + at)
            hashes.append(hashes_here)
            at = cut
        places = np.concatenate([np.zeros((0, 2), np.int64), *places])
        counts = np.diff(np.searchsorted(places[:, 0], offsets[start:end + 1]))
        yield start, np.concatenate([np.zeros(0, np.uint64), *hashes]), counts, places
        start = end
