"""Removing runs of lines that were copied from earlier documents.

The suffixes of a document are the sequences of lines from each line on.  All
suffixes of the corpus are ranked by prefix doubling: ranks that tell apart
suffixes by their first h lines are paired with the ranks h lines further on,
which tells them apart by their first 2h lines, until no two share a rank.  A
rank is a place in the suffix array, and suffixes that share one are an interval
of it with that many lines in common.  In each interval the suffix that stands
first in the corpus is the original and the others begin later copies.  A line
that occurs once ends the suffixes before it, as no copied run goes beyond it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.common import WORD, columns_of, documents, stored

# A short line may be repeated by chance (a heading, a list mark); two in a row are copied.
LEAST_LINES = 2
# A line of so many words is a passage and copied by itself.  Scripts without spaces count by characters.
LONG_WORDS = 50
LONG_CHARACTERS = 300

_DOCUMENT = ["doc_id", "text_hash"]


def _place() -> Column:
    """Order of lines in the corpus; a document without an id comes last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), *_DOCUMENT, "n")


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _is_long(line: Column) -> Column:
    # Words are counted only where as many could fit, with a space between them.
    fits = F.length(line) >= 2 * LONG_WORDS - 1
    return (F.length(line) >= LONG_CHARACTERS) | (fits & (F.regexp_count(line, F.lit(WORD)) >= LONG_WORDS))


def _repeated_lines(texts: DataFrame) -> DataFrame:
    """Lines that occur twice in the corpus: their document, number ``n`` among its visible lines, place, and whether they are long."""
    numbered = F.transform(_lines(F.col("text")), lambda x, k: F.struct(k.alias("line"), F.trim(x).alias("said")))
    lines = (texts.select(*_DOCUMENT, F.posexplode(F.filter(numbered, lambda x: x["said"] != "")).alias("n", "at"))
             .select(*_DOCUMENT, "n", "at.line", F.xxhash64("at.said").alias("id"), _is_long(F.col("at.said")).alias("long")))
    # Written first: Spark then splits the join's share of a line that much of the corpus repeats.
    twice = stored(lines.groupBy("id").count().where("count > 1").select("id"), "lines_twice")
    return lines.join(twice.hint("merge"), "id").dropDuplicates([*_DOCUMENT, "n"])


def _refine(suffixes: DataFrame, further: int) -> DataFrame:
    """Rank suffixes by their own rank and then by that of the suffix ``further`` lines on.

    Equal pairs are put together before they are ordered, and ranges of the
    order go to different tasks, however many suffixes begin with one line.
    Documents whose suffixes all have ranks of their own are left out.
    """
    document = Window.partitionBy(*_DOCUMENT)
    there = document.orderBy("n").rangeBetween(further, further)
    pairs = (suffixes.select("*", F.max("shared").over(document).alias("unsettled"), F.first("rank").over(there).alias("next"),
                             F.coalesce(F.first("complete").over(there), F.lit(False)).alias("goes_on"))
             .where("unsettled"))
    # Numbers rise from range to range and within each; once written they are fixed.
    ranks = stored(pairs.groupBy("rank", "next").agg(F.count("*").alias("alike"), F.min(_place()).alias("first"))
                   .repartitionByRange("rank", "next").sortWithinPartitions("rank", "next")
                   .select(F.struct("rank", "next").alias("pair"), F.monotonically_increasing_id().alias("new_rank"), "alike", "first"),
                   "line_ranks")
    complete = F.col("complete") & F.col("goes_on")
    return (pairs.join(ranks.hint("merge"), F.struct("rank", "next").eqNullSafe(F.col("pair")))
            .select(*_DOCUMENT, "n", F.col("new_rank").alias("rank"), complete.alias("complete"),
                    (complete & (F.col("alike") > 1)).alias("shared"), (complete & (_place() != F.col("first"))).alias("later")))


def _later_copies(lines: DataFrame, least: int) -> DataFrame:
    """Where (``n``) a run begins that also begins earlier, and the line number ``reach`` where it ends.

    Each round of doubling gives the intervals of suffixes with ``have`` lines
    in common.  The runs of all rounds overlap to the longest repeated ones.
    """
    alone = lines.where(F.lit(least == 1) | F.col("long"))
    first = stored(alone.groupBy(F.col("id").alias("of_id")).agg(F.min(_place()).alias("first")), "first_lines")
    runs = [alone.join(first.hint("merge"), F.col("id") == F.col("of_id")).where(_place() != F.col("first"))
            .select(*_DOCUMENT, "n", (F.col("n") + 1).alias("reach"))]
    suffixes = lines.select(*_DOCUMENT, "n", F.col("id").alias("rank"), F.lit(True).alias("complete"), F.lit(True).alias("shared"))
    have = 1
    while not suffixes.where("shared").isEmpty():
        # Runs of the least length are found even where it is no power of two.
        further = least - have if have < least < 2 * have else have
        suffixes, have = stored(_refine(suffixes, further), "line_suffixes"), have + further
        if have >= least:
            runs.append(suffixes.where("later").select(*_DOCUMENT, "n", (F.col("n") + have).alias("reach")))
    return reduce(DataFrame.unionAll, runs)


def copied_runs(texts: DataFrame, least: int = LEAST_LINES) -> DataFrame:
    """``runs`` of lines (first and last, from 0) of each document that occur earlier in the corpus."""
    lines = stored(_repeated_lines(texts), "repeated_lines")
    marks = lines.select(*_DOCUMENT, "n", "line").unionByName(_later_copies(lines, least), allowMissingColumns=True)
    in_order = Window.partitionBy(*_DOCUMENT).orderBy("n")
    copied = marks.withColumn("reach", F.max("reach").over(in_order)).where("line IS NOT NULL AND reach > n")
    return (copied.withColumn("island", F.col("n") - F.row_number().over(in_order)).groupBy(*_DOCUMENT, "island")
            .agg(F.struct(F.min("line").alias("first"), F.max("line").alias("last")).alias("run"), F.count("*").alias("n"))
            .groupBy(*_DOCUMENT).agg(F.sort_array(F.collect_list("run")).alias("runs"), F.sum("n").alias("n_copied")))


def without_copied_lines(docs: DataFrame, least: int = LEAST_LINES) -> DataFrame:
    """Every document (as ``row``) with its ``text`` without copied runs, and how much was taken out.

    A run of at least ``least`` visible lines, or of one long line, is copied
    when the same lines follow each other earlier: in a document with a smaller
    id (null last), or earlier in the same one.  Lines are compared without
    outer spaces; blank lines do not count, and go where they lie inside a
    copied run.  Rows repeated with id and text are one document; a null text
    stays null.
    """
    texts = docs.select(F.struct(*columns_of(docs)).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.xxhash64("text").alias("text_hash"))
    runs = stored(copied_runs(texts.select(*_DOCUMENT, "text"), least)
                  .toDF("of_id", "of_hash", "runs", "n_copied"), "copied_runs")
    # One plan at every size: a merge join does not turn with the number of runs.
    found = texts.join(runs.hint("merge"), F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left")
    kept = F.filter(_lines(F.col("text")), lambda x, k: ~F.exists("runs", lambda run: k.between(run["first"], run["last"])))
    return found.select(
        "row", F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"), F.coalesce(F.size("runs"), F.lit(0)).cast("long").alias("n_runs"))


def copied_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand in earlier ones."""
    cut = without_copied_lines(documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("row.doc_id", "n_copied", "n_runs", "text")
