"""Mixing sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.common import WORD, columns_of, documents, stored

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# Words of the mix for each word of the corpus.
VOLUME = 1.5
# No source gives more than this many times its words.
MOST_REPEATS = 2
# Hash seeds that each source tries; the one whose draw comes nearest to the target is used.
SEEDS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(doc_id: Column, seed: Column) -> Column:
    """A number from 0 to 1 that depends on the id and the seed only."""
    return F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 40)) / (1 << 40)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, volume: float = VOLUME,
                   most: float = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    The sources share ``volume`` times all words by weight.  A target stops at
    ``most`` times its source's words; what is over goes to the others by
    weight.  With sources in order of cap / weight, those that stop are the
    first ones, so one pass of running sums finds the common level.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = per_source.select("*", weight.alias("weight"), (F.col("source_size") * float(most)).alias("cap"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * volume - before) / left
    levels = ranked.select("*", level.alias("level"))
    shared = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return (levels.select("*", shared.alias("shared"))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("shared") * F.col("weight"), F.col("cap"))).alias("target")))


def source_plan(docs: DataFrame, **shares) -> DataFrame:
    """One row per source: its size, target, repetition rate and hash seed."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing_sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = stored(source_targets(sizes, **shares).withColumn("rate", rate)
                     .withColumnRenamed("source", "of_source"), "mixing_targets")
    drawn = sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    taken = [F.sum(F.when(_draw(F.col("doc_id"), F.lit(seed)) < F.col("rate") % 1, F.col("size")).otherwise(0))
             for seed in range(SEEDS)]
    wanted = F.first("target") - F.floor(F.first("rate")) * F.first("source_size")
    misses = F.array(*[F.struct(F.abs(x - wanted).alias("miss"), F.lit(seed).alias("seed"))
                       for seed, x in enumerate(taken)])
    seeds = drawn.groupBy("of_source").agg(F.array_min(misses)["seed"].alias("seed"))
    seeds = seeds.withColumnRenamed("of_source", "seed_source")
    return stored(targets.join(seeds, F.col("of_source").eqNullSafe(F.col("seed_source"))).drop("seed_source"),
                  "mixing_plan")


def copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row of ``docs`` (as ``row``) with its source's plan and ``copies``, how often the mix takes it.

    A source's rows are taken floor(rate) times, and once more with the
    remaining probability, decided by a hash of the id.  Reruns agree.
    """
    rows = docs.select(F.struct(*columns_of(docs)).alias("row"))
    more = _draw(F.col("row.doc_id"), F.col("seed")) < F.col("rate") % 1
    return (rows.join(plan, F.col("row.source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", F.floor("rate") + more.cast("long")))


def mix(docs: DataFrame, **shares) -> DataFrame:
    """The mixed documents: rows of ``docs``, left out, once or repeated.

    Null texts count no words, null sources are one source (last by name), and
    rows that share an id are taken alike.
    """
    taken = copies(docs, source_plan(docs, **shares)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*")


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = documents(spark, data_dir)
    size = word_count(F.col("row.text"))
    return copies(docs, source_plan(docs)).select(
        "row.doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken"))
