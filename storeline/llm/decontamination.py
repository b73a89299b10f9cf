"""Finding benchmark items inside documents, also when words were changed.

The CGK embedding walks over a window of words and repeats a word or moves on
as a random function of step and word tells.  Windows a few word edits apart
soon walk in step again, so their walks differ in few steps: edit distance has
become Hamming distance.  Locality-sensitive hashing then samples some steps of
several such walks; windows that agree on a sample are compared exactly.

Windows start at every word of a document and are as long as an item.  The
first steps of a walk do not depend on the window's length, so one walk serves
items of every length, and every word of an item may be where its walk starts,
so that a changed word spoils only the walks that begin just before it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeline.llm.common import documents, map_texts
from storeline.llm.words import LETTERS_AND_DIGITS, mix, word_hashes

# An item is found where at most this share of its words was changed, left out or added.
EDITS = 0.2
# Share of planted copies with that many edits that the hashing has to find.
RECALL = 0.99
MOST_WALKS = 24
# Steps of a walk; shorter items are searched with shorter walks.
STEPS = (12, 6, 3, 1)
# Words of benchmark items that are searched in one pass over the documents.
BLOCK_WORDS = 50_000
_TABLE_BITS = 21

LEAK = "item_id long, item_words long, edits long, end_word long"
FOUND = f"leaks array<struct<{LEAK}>>"


def _walks(words: np.ndarray, steps: int, walk: int) -> np.ndarray:
    """Sampled walk from each word on; ``words`` ends with at least ``steps`` words of padding."""
    rng = np.random.default_rng([steps, walk])
    sampled = set(rng.choice(steps, size=(steps + 1) // 2, replace=False).tolist())
    n = len(words) - steps
    at, key = np.arange(n, dtype=np.int32), np.zeros(n, np.uint64)
    for step in range(max(sampled) + 1):
        word = words[at]
        if step in sampled:
            key = (key + word) * np.uint64(rng.integers(1 << 62) * 2 + 1)
        at += (word * np.uint64(rng.integers(1 << 62) * 2 + 1) >> np.uint64(63)).astype(np.int32)
    return mix(key)


def edit_distance_inside(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any part of ``text``, and where that part ends."""
    place = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, word in enumerate(item, 1):
        best = np.minimum(row + 1, np.concatenate([[k], row[:-1] + (text != word)]))
        row = np.minimum.accumulate(best - place) + place
    end = int(row.argmin())
    return int(row[end]), end


@dataclass
class BenchmarkIndex:
    items: list[tuple[int | None, np.ndarray]]
    walks: dict[int, int]  # steps -> number of walks
    keys: dict[int, np.ndarray]  # steps -> sorted keys
    owners: dict[int, np.ndarray]  # steps -> item and offset of each key

    def candidates(self, words: np.ndarray, steps: int) -> np.ndarray:
        """Rows of: where a walk met an item's walk, the item's number, where the item would begin."""
        keys, owners, found = self.keys[steps], self.owners[steps], []
        # Most words are ruled out by the first bits of their key.
        shift = np.uint64(64 - _TABLE_BITS)
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[keys >> shift] = True
        padded = np.concatenate([words, np.zeros(steps, np.uint64)])
        for walk in range(self.walks[steps]):
            here = _walks(padded, steps, walk)
            maybe = np.flatnonzero(table[here >> shift])
            low, high = (np.searchsorted(keys, here[maybe], side) for side in ("left", "right"))
            n = high - low
            which = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            at = np.repeat(maybe, n)
            found.append(np.stack([at, owners[which, 0], at - owners[which, 1]], axis=1))
        return np.concatenate(found)


def steps_for(words: int) -> int:
    return next(s for s in STEPS if words >= s)


def build_index(items: list[tuple[int | None, np.ndarray]]) -> BenchmarkIndex:
    """Index every item, adding walks until edited copies of the items reach the target recall."""
    index = BenchmarkIndex([x for x in items if len(x[1])], {}, {}, {})
    groups = defaultdict(list)
    for number, (_, words) in enumerate(index.items):
        groups[steps_for(len(words))].append(number)
    rng = np.random.default_rng(1)
    for steps, numbers in groups.items():
        trials = [(k, _edited(index.items[k][1], rng)) for k in numbers[:200]]
        missed = set(range(len(trials)))
        keys, owners = [], []
        for walk in range(MOST_WALKS):
            here = []
            for number in numbers:
                words = index.items[number][1]
                # Later starts would leave the item before the walk ends.
                starts = len(words) - (steps + 1) // 2
                found = _walks(np.concatenate([words, np.zeros(steps, np.uint64)]), steps, walk)[:max(starts, 1)]
                here.append(found)
                owners.append(np.stack([np.full(len(found), number), np.arange(len(found))], axis=1))
            keys += here
            of = dict(zip(numbers, here))
            missed -= {k for k in missed if np.isin(
                _walks(np.concatenate([trials[k][1], np.zeros(steps, np.uint64)]), steps, walk), of[trials[k][0]]).any()}
            if len(missed) <= (1 - RECALL) * len(trials):
                break
        else:
            raise ValueError(f"{MOST_WALKS} walks of {steps} steps miss {len(missed)} of {len(trials)} edited items")
        order = np.argsort(all_keys := np.concatenate(keys), kind="stable")
        index.walks[steps] = walk + 1
        index.keys[steps], index.owners[steps] = all_keys[order], np.concatenate(owners)[order]
    return index


def _edited(words: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A copy with as many random edits as the search has to stand."""
    copy = words.tolist()
    for _ in range(int(EDITS * len(words))):
        at, new = rng.integers(len(copy)), int(rng.integers(1 << 62))
        copy[at:at + 1] = [[new], [], [copy[at], new]][rng.integers(3)]
    return np.array(copy, np.uint64)


def _leaks(words: np.ndarray, starts: np.ndarray, index: BenchmarkIndex) -> dict[int, list]:
    """For each text (its words begin at ``starts``) the items it holds, at their best place."""
    best = {}
    for steps in index.keys:
        met = index.candidates(words, steps)
        met[:, 0] = np.searchsorted(starts, met[:, 0], "right") - 1
        met = np.unique(met, axis=0)
        lengths = np.array([len(item) for _, item in index.items])
        allowed = (EDITS * lengths).astype(int)
        # Places of the same item that are close together are compared as one.
        new = np.ones(len(met), bool)
        new[1:] = (met[1:, :2] != met[:-1, :2]).any(axis=1) | (np.diff(met[:, 2]) > allowed[met[1:, 1]])
        firsts = np.flatnonzero(new)
        for first, last in zip(firsts.tolist(), [*(firsts[1:] - 1).tolist(), len(met) - 1]):
            text, number, at = met[first].tolist()
            item_id, item = index.items[number]
            low = max(at - int(allowed[number]), int(starts[text]))
            high = min(int(met[last, 2]) + len(item) + int(allowed[number]), int(starts[text + 1]))
            edits, end = edit_distance_inside(item, words[low:high])
            if edits <= allowed[number] and edits < best.get((text, number), (len(item) + 1,))[0]:
                best[text, number] = (edits, low + end - int(starts[text]))
    found = defaultdict(list)
    for (text, number), (edits, end) in sorted(best.items()):
        item_id, item = index.items[number]
        found[text].append({"item_id": item_id, "item_words": len(item), "edits": edits, "end_word": end})
    return found


def _search(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("item_words", pa.int64()), ("edits", pa.int64()),
                               ("end_word", pa.int64())]))
    for batch in batches:
        leaks = [[] for _ in range(batch.num_rows)]
        for first, words, counts in word_hashes(batch.column("text"), LETTERS_AND_DIGITS):
            if len(words):
                for text, found in _leaks(words, np.concatenate([[0], np.cumsum(counts)]), index).items():
                    leaks[first + text] = found
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(leaks, kind)], names=["row", "leaks"])


def benchmark_indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes of blocks of items; each block has a bounded size, however many items there are."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        words = [w for _, w, _ in word_hashes(pa.array([row.text], pa.string()), LETTERS_AND_DIGITS)][0]
        if block and size + len(words) > BLOCK_WORDS:
            yield build_index(block)
            block, size = [], 0
        block.append((row.item_id, words))
        size += len(words)
    if block:
        yield build_index(block)


def _searched(docs: DataFrame, index: BenchmarkIndex, keep: list[str] | None = None) -> DataFrame:
    return map_texts(docs, partial(_search, index=index), FOUND, keep, F.lower("text"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that its whole text holds.

    Words are runs of letters and digits in lower case.  An item counts as held
    where at most ``EDITS`` of its words differ from some part of the text;
    ``edits`` are those of the best place and ``end_word`` is where that ends.
    Null texts and items without words match nothing; repeated rows match alike.
    """
    found = [_searched(docs, index, ["doc_id"]).select("row.doc_id", F.explode("leaks").alias("leak"))
             for index in benchmark_indexes(benchmark)]
    nothing = docs.sparkSession.createDataFrame([], StructType([docs.schema["doc_id"], *StructType.fromDDL(LEAK)]))
    return reduce(DataFrame.union, [x.select("doc_id", "leak.*") for x in found], nothing)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    for index in benchmark_indexes(benchmark):
        docs = _searched(docs, index).where(F.size("leaks") == 0).select("row.*")
    return docs


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which items of the benchmark."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
