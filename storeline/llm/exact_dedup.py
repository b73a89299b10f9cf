"""Exact duplicates by sorting whole contents.

Texts are range-partitioned by sampled splitters and sorted by Spark's external
sort, so equal texts become neighbours; each partition is then read once, front
to back, comparing every text with the one before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import SPACES, documents, stored

# Bytes of a text that the sampled splitters see.  Splitters travel through
# Spark's driver, so they carry a short prefix and a hash instead of whole texts.
SPLITTER_CHARS = 32

_RUN_SCHEMA = ("doc_id long, text_sha256 string, keep_id long, group_size long, "
               "kept boolean, at_edge boolean")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label sorted rows with their run of equal neighbouring texts.

    A run is written once it ends, so only its ids are held, never its texts.
    The first and the last run may go on in a neighbouring partition.
    """
    def rows(text: str, ids: list[pa.Array], at_edge: bool) -> pa.RecordBatch:
        run = pa.concat_arrays(ids)
        n = len(run)
        digest = hashlib.sha256(text.encode()).hexdigest()
        return pa.RecordBatch.from_arrays(
            [run, pa.repeat(digest, n), pa.repeat(run[0], n), pa.repeat(pa.scalar(n, pa.int64()), n),
             pa.array([True] + [False] * (n - 1)), pa.repeat(at_edge, n)],
            names=["doc_id", "text_sha256", "keep_id", "group_size", "kept", "at_edge"])

    text, ids, first = None, [], True
    for batch in batches:
        if not batch.num_rows:
            continue
        texts, doc_ids = batch.column("text"), batch.column("doc_id")
        changed = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False).nonzero()[0] + 1
        starts = [0, *changed.tolist(), len(texts)]
        done = []
        for start, end in zip(starts, starts[1:]):
            here = texts[start].as_py()
            if ids and here != text:
                done.append(rows(text, ids, first))
                ids, first = [], False
            text = here
            ids.append(doc_ids[start:end])
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
    if ids:
        yield rows(text, ids, True)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Texts are equal when identical after replacing each run of white space by
    one space; null counts as empty.  Of equal texts the row with the smallest
    id stays (rows with a null id come last); of repeated rows with that id, one.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), SPACES, " ").alias("text"))
    # The id is part of the range, so a text that much of the corpus repeats
    # is spread over several partitions.
    key = [F.substring("text", 1, SPLITTER_CHARS), F.xxhash64("text"), F.col("doc_id").asc_nulls_last()]
    runs = stored(
        texts.repartitionByRange(*key)
        .sortWithinPartitions(*key[:2], "text", key[2])
        .mapInArrow(_runs, _RUN_SCHEMA), "exact_duplicates")
    # At most two runs of a partition reach its edges: few rows, whatever the groups' sizes.
    across = (runs.where("at_edge").groupBy("text_sha256")
              .agg(F.min("keep_id").alias("first_id"), F.count("*").alias("edge_size"))
              .withColumnRenamed("text_sha256", "edge_sha256"))
    return (runs.join(F.broadcast(across), F.col("at_edge") & (F.col("text_sha256") == F.col("edge_sha256")), "left")
            .select("doc_id",
                    F.when(F.col("at_edge"), F.col("first_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.when(F.col("at_edge"), F.col("edge_size")).otherwise(F.col("group_size")).alias("group_size"),
                    (F.col("kept") & (~F.col("at_edge") | F.col("keep_id").eqNullSafe(F.col("first_id"))))
                    .alias("kept"),
                    "text_sha256"))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_duplicates(documents(spark, data_dir))
