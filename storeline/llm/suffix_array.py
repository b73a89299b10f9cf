"""Suffix arrays in numpy by two-stage sorting."""

from __future__ import annotations

import numpy as np

# Ends each string; no byte of UTF-8 text has this value.
END = 0xFF


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts like them."""
    padded = np.concatenate([text, np.full(8, END, np.uint8)]).astype(np.uint64)
    word = padded.copy()
    for width in (1, 2, 4):
        word = (word[:-width] << np.uint64(8 * width)) | word[width:]
    return word[:len(text)]


def _sort_directly(places: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes at least, eight at a time."""
    order = places[np.argsort(words[places], kind="stable")]
    tied = np.append(False, words[order[1:]] == words[order[:-1]])
    for at in range(8, depth, 8):
        # Members of a group of equal suffixes: those tied to the one before, and that one.
        members = np.flatnonzero(tied | np.append(tied[1:], False))
        if not len(members):
            break
        group = np.cumsum(~tied[members])
        here = order[members]
        key = words[np.minimum(here + at, len(words) - 1)]
        by = np.lexsort([key, group])
        order[members], key = here[by], key[by]
        tied[members] = np.append(False, (key[1:] == key[:-1]) & (group[1:] == group[:-1]))
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` sorted by the ``depth`` bytes from each on, or more.

    Only suffixes smaller than their successor (the suffix one byte on) are
    sorted directly.  The others follow from one scan over the buckets of first
    bytes: when a suffix is reached, the one before it, if larger, takes the
    next place in its own bucket.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    # Runs of one byte compare with their successor as the run's last byte does.
    change = np.append(text[1:] != text[:-1], True)
    last = np.minimum.accumulate(np.where(change, np.arange(n), n)[::-1])[::-1]
    smaller = np.append(text[:-1] < text[1:], False)[last]
    direct = _sort_directly(np.flatnonzero(smaller), _words(text), depth)
    direct_ends = np.searchsorted(text[direct], np.arange(257))
    induced = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    buckets = []
    for byte in np.flatnonzero(np.bincount(text, minlength=256)):
        reached = induced[byte]
        new = np.concatenate([np.zeros(0, np.int64), *reached])
        while len(new):
            new = new[new > 0] - 1
            new = new[text[new] == byte]
            reached.append(new)
        bucket = np.concatenate([*reached, direct[direct_ends[byte]:direct_ends[byte + 1]]]).astype(np.int64)
        buckets.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        ends = np.searchsorted(text[before], np.arange(257))
        for other in np.flatnonzero(np.diff(ends)):
            induced[other].append(before[ends[other]:ends[other + 1]])
    return np.concatenate(buckets)


def same_prefix(order: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix but the first has ``length`` bytes in common with the one before it."""
    words, alike = _words(text), np.arange(len(order) - 1)
    for at in [*range(0, length - 8, 8), max(length - 8, 0)]:
        one, other = order[alike] + at, order[alike + 1] + at
        inside = np.maximum(one, other) < len(text)
        alike, one, other = alike[inside], one[inside], other[inside]
        alike = alike[words[one] == words[other]]
    same = np.zeros(len(order) - 1, bool)
    same[alike] = True
    return same
