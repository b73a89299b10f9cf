"""Documents whose sets of word shingles are alike, joined by token combinations.

Two sets with a Jaccard similarity of at least the threshold differ in few of
their tokens, so among the rarest tokens of either set (its prefix) some are
shared.  Rare tokens are indexed one by one.  Frequent ones would bring together
unrelated documents, so the prefix is extended until two of a class must be
shared, and pairs of them are indexed.  Whatever meets in the index is compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.common import columns_of, documents, map_texts, stored
from storeline.llm.components import components
from storeline.llm.words import SPACED, mix, word_hashes

# Tokens are counted in a table of this many bits, whatever the size of the corpus.
COUNT_BITS = 20
_SLOT_BITS = 16
# A token is rare when its cell of the table counts no more than this.
RARE = 2
# Frequent tokens are paired within classes; a set of twice as many tokens has twice as many classes.
TOKENS_PER_CLASS = 8
# Sets that one task compares with each other, or with as many others, and the tokens in them.
BLOCK_SETS = 1_000
BLOCK_TOKENS = 1_000_000


@dataclass(frozen=True)
class Likeness:
    """Sets of ``words``-word shingles link when 100 * intersection >= ``percent`` * union."""
    words: int = 5
    percent: int = 80

    def spare(self, size: int) -> int:
        """How many of a set's tokens a linked set can lack."""
        return size - -(-self.percent * size // 100)

    def linked(self, shared: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (size + other - shared)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number and sorted distinct shingle hashes of each text; of a shorter text, one shingle of all its words."""
    for first, hashes, counts in word_hashes(texts, SPACED):
        shingles = np.zeros(len(hashes), np.uint64)
        for k in range(min(words, len(hashes))):
            shingles[:len(hashes) - k] = mix(shingles[:len(hashes) - k] + hashes[k:])
        end = 0
        for number, n in enumerate(counts.tolist(), first):
            start, end = end, end + n
            if n >= words:
                yield number, np.unique(shingles[start:end - words + 1])
            else:
                whole = np.zeros(min(n, 1), np.uint64)
                for word in hashes[start:end]:
                    whole = mix(whole + word)
                yield number, whole + np.uint64(n)


def _count(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        waiting, size = [], 0
        for _, tokens in shingle_sets(batch.column("text"), words):
            waiting.append(tokens >> np.uint64(64 - COUNT_BITS))
            size += len(tokens)
            if size > 1 << COUNT_BITS:
                counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=len(counts))
                waiting, size = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=len(counts))
    if counts.any():
        slots = counts.reshape(-1, 1 << _SLOT_BITS)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slots))), pa.array([x.tobytes() for x in slots])],
                                         names=["slot", "counts"])


def _sum_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = {}
    for batch in batches:
        for slot, counts in zip(batch.column("slot").to_pylist(), batch.column("counts").to_pylist()):
            total[slot] = total.get(slot, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                                     names=["slot", "counts"])


def token_levels(docs: DataFrame, words: int) -> np.ndarray:
    """For each cell of the table how frequent its tokens are over all documents: 0 for rare, then by eighths of a doubling."""
    kind = "slot long, counts binary"
    rows = (docs.select("text").mapInArrow(partial(_count, words=words), kind)
            .repartition("slot").mapInArrow(_sum_slots, kind).collect())
    counts = np.zeros((1 << (COUNT_BITS - _SLOT_BITS), 1 << _SLOT_BITS), np.int64)
    for slot, data in rows:
        counts[slot] = np.frombuffer(data, np.int64)
    counts = counts.ravel()
    return np.where(counts > RARE, 1 + 8 * np.log2(np.maximum(counts, 1)), 0).clip(0, 255).astype(np.uint8)


def signatures(tokens: np.ndarray, levels: np.ndarray, likeness: Likeness) -> np.ndarray:
    """Index keys of a set.  Two different sets that link have one in common."""
    if len(tokens) < 2:
        return np.zeros(0, np.uint64)
    level = levels[tokens >> np.uint64(64 - COUNT_BITS)]
    # Rarest first; tokens are sorted, so equal keys keep their order.
    order = np.argsort(level.astype(np.uint64) << np.uint64(56) | tokens >> np.uint64(8), kind="stable")
    needed = likeness.spare(len(tokens)) + 1
    if not level[order[needed - 1]]:
        return tokens[order[:needed]]
    tokens, frequent = tokens[order], level[order] > 0
    keys = []
    # The number of classes is that of the smaller of two linked sets.
    for classes in {_classes(-(-likeness.percent * len(tokens) // 100)), _classes(len(tokens))}:
        token_class = (tokens % np.uint64(classes)).astype(np.int64)
        # Of each class of frequent tokens one may be shared without making a pair.
        counts = np.ones(len(tokens), np.int64)
        at = np.flatnonzero(frequent)
        counts[at[np.unique(token_class[at], return_index=True)[1]]] = 0
        length = int(np.searchsorted(np.cumsum(counts), needed)) + 1
        rare = ~frequent[:length]
        keys.append(tokens[:length][rare])
        some, of = tokens[:length][~rare], token_class[:length][~rare]
        by_class = np.lexsort([some, of])
        some, of = some[by_class], of[by_class]
        for apart in range(1, len(some)):
            pair = of[apart:] == of[:-apart]
            if not pair.any():
                break
            keys.append(mix(some[:-apart][pair] + mix(some[apart:][pair])))
    return np.unique(np.concatenate(keys))


def _classes(size: int) -> int:
    return 1 << max(size // TOKENS_PER_CLASS, 1).bit_length() - 1


def _set_hash(tokens: np.ndarray) -> int:
    """Names a set; equal for documents with equal sets."""
    return int(mix(np.add.reduce(mix(tokens), keepdims=True) + np.uint64(len(tokens)))[0].view(np.int64))


def _index(batches: Iterator[pa.RecordBatch], levels: np.ndarray, likeness: Likeness) -> Iterator[pa.RecordBatch]:
    seen, no_keys = set(), np.zeros(0, np.int64)
    for batch in batches:
        sizes, names, keys = [], [], []
        for _, tokens in shingle_sets(batch.column("text"), likeness.words):
            sizes.append(len(tokens))
            names.append(_set_hash(tokens) if len(tokens) else None)
            # Of equal sets in a task one gives its keys.
            keys.append(no_keys if names[-1] in seen else signatures(tokens, levels, likeness).view(np.int64))
            seen.add(names[-1])
        ends = np.cumsum([0, *map(len, keys)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))],
            names=["row", "n_shingles", "set", "keys"])


def _tokens(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [tokens.view(np.int64) for _, tokens in shingle_sets(batch.column("text"), words)]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sets, pa.list_(pa.int64()))], names=["row", "tokens"])


def _links(group: pa.Table, likeness: Likeness) -> pa.Table:
    """Compare all sets of a group exactly; link each with the first one that it reaches."""
    names, first = np.unique(group["set"].to_numpy(), return_index=True)
    tokens = group["tokens"].combine_chunks()
    sets = [tokens[int(k)].values.to_numpy() for k in first]
    sizes = np.array([len(x) for x in sets], np.int32)
    # Tokens of a single set are in no intersection.
    _, token, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(n > 1, np.cumsum(n > 1) - 1, -1)[token]
    row = np.repeat(np.arange(len(sets)), sizes)
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = max(4_000_000 // len(sets), 1)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        present = np.zeros((len(sets), width), np.float32)
        present[row[part], column[part] - start] = 1
        shared += present @ present.T
    # Row by row: the comparison needs several numbers for each pair.
    linked = np.stack([likeness.linked(row.astype(np.int64), size, sizes) for row, size in zip(shared, sizes.tolist())])
    np.fill_diagonal(linked, True)
    root = np.full(len(sets), -1)
    for k in range(len(sets)):
        if root[k] < 0:
            reached, new = linked[k].copy(), np.flatnonzero(linked[k])
            while len(new):
                now = linked[new].any(axis=0) & ~reached
                reached |= now
                new = np.flatnonzero(now)
            root[reached] = k
    other = np.flatnonzero(root != np.arange(len(sets)))
    return pa.table({"a": names[other], "b": names[root[other]]})


def _groups(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``group`` of every document; no group for texts without words."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    levels = token_levels(texts, likeness.words)
    indexed = stored(
        map_texts(texts, partial(_index, levels=levels, likeness=likeness),
                  "n_shingles long, set long, keys array<long>", ["doc_id", "text_hash"])
        .select("row.*", "n_shingles", "set", "keys"), "shingle_index")

    # Sets that share a key hang on the key's smallest set: as many links as keys, never all pairs.
    keys = indexed.select("set", F.explode("keys").alias("key"))
    smallest = F.min("set").over(Window.partitionBy("key").orderBy("set"))
    met = keys.select(F.col("set").alias("a"), smallest.alias("b")).where("a <> b")
    maybe = components(met)
    members = stored(maybe.union(maybe.select("root", "root").distinct()).toDF("set", "maybe_id"), "shingle_groups")

    # One document stands for all with its set.
    chosen = (indexed.join(members, "set").groupBy("set", "maybe_id", "n_shingles")
              .agg(F.min(F.struct("doc_id", "text_hash")).alias("doc")))
    blocks = (chosen.groupBy("maybe_id").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_TOKENS, F.count("*") / BLOCK_SETS)).alias("blocks"))
              .withColumnRenamed("maybe_id", "of_group"))
    chosen = stored(chosen.join(blocks, F.col("maybe_id") == F.col("of_group"))
                    .select("set", "maybe_id", "blocks", F.col("doc.doc_id").alias("chosen_id"),
                            F.col("doc.text_hash").alias("chosen_hash")), "shingle_choice")
    block = F.pmod("set", "blocks")
    compared = (
        # One plan at every size: a merge join does not turn with the number of groups.
        map_texts(texts.join(chosen.hint("merge"), F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("text_hash") == F.col("chosen_hash"))),
                  partial(_tokens, words=likeness.words), "tokens array<long>", ["set", "maybe_id", "blocks"])
        .select("row.*", "tokens")
        # Every block of a large group meets every other one in a task of its own.
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("set", "tokens", "maybe_id", F.least(block, "other").alias("low"), F.greatest(block, "other").alias("high"))
        .groupBy("maybe_id", "low", "high").applyInArrow(lambda group: _links(group, likeness), "a long, b long"))
    linked = components(compared)

    return indexed.join(linked, F.col("set") == F.col("vertex"), "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("root", "set").alias("group"))


def near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Words are separated by white space, with A-Z in lower case; a text of fewer
    words than a shingle is one shingle.  ``component_id`` is the smallest
    ``doc_id`` that a document reaches over links.  Texts without words, and
    null ones, link with nothing; equal texts do, null ids included.
    """
    groups = _groups(docs, likeness)
    smallest = groups.where("group is not null").groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("least_id"))
    return groups.join(smallest, F.col("group") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("least_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, that with the smallest id (null last).

    Rows without words stay, but for rows repeated with id and text.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    groups = _groups(docs, likeness)
    chosen = (groups.where("group is not null").groupBy("group").agg(F.min(place).alias("place")).select("place.*")
              .union(groups.where("group is null").select(place.alias("place")).distinct().select("place.*")))
    rows = docs.select(F.struct(*columns_of(docs)).alias("row"), F.col("doc_id").cast("long").alias("of_id"),
                       F.xxhash64("text").alias("of_hash"))
    return (rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left_semi")
            .dropDuplicates(["of_id", "of_hash"]).select("row.*"))


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return near_duplicates(documents(spark, data_dir), Likeness(words=3, percent=90))
