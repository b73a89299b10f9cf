"""Incremental jobs: the batch jobs kept current as export files arrive.

Every stream reads arriving Parquet files with a declared schema and handles
each micro-batch in ``foreachBatch``:

1. the batch's input rows are appended to an input log tagged with the batch
   id (a batch replayed after a restart is ignored on read, and the stream's
   checkpoint records which files were consumed, so a restart neither loses
   nor repeats input);
2. only the keys the batch touches are recomputed (the polls, runs, sale days
   or controllers in the batch), from every logged row of those keys, so
   late, split and repeated deliveries give the same rows as a batch run;
3. the recomputed rows are appended to a keyed result log; the current table
   takes, per key, the rows of the newest batch.

The jobs take a ``state`` folder: a later call with the same one takes in only
what has arrived since.

Nothing is deleted: logs and results are append-only parts of the state
folder, which lives under the session's shared working folder.  Once many
parts follow a log's last compacted base, the log is rewritten as a new base;
older parts stay on disk but are no longer read.

The two merge jobs (``sales_table_upsert``, ``document_collection_upsert``)
apply batches to a stored table by row key, copy-on-write per row-key bucket:
a batch rewrites only the buckets its keys fall in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.functions.text import AMOUNT_TYPE
from storeline.operators import cells as C
from storeline.operators import inventory as INV
from storeline.operators import packed as P
from storeline.operators import sales as S
from storeline.operators import wlan as W
from storeline.session import run_dir
from storeline.sources import store
from storeline.sources.tables import SCHEMAS, read_table, table_path

BATCH = "_batch"
DELETED = "_deleted"


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path`` (file streams take directories or globs)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def run_stream(spark: SparkSession, source: str, schema: str,
               handler: Callable[[DataFrame, int], None], checkpoint: str,
               max_files_per_trigger: int | None = None,
               processing_time: str | None = None) -> None:
    """Run ``handler`` over the files arriving at ``source``.

    With ``processing_time`` (e.g. ``"10 minutes"``, the polling interval of
    the controllers) the stream keeps running and the call blocks until it is
    stopped; without it every file available now is processed, in batches of
    ``max_files_per_trigger`` files, and the call returns when done.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    writer = (reader.parquet(source).writeStream
              .foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    writer.start().awaitTermination()


# Log partitioning: each input log is split into bucket folders by the key the
# batch recomputes, so a batch reads only the buckets its keys fall in.
BUCKET = "log_bucket"
DAY_BUCKETS = 64          # sale days hashed into 64 folders
CONTROLLER_BUCKETS = 64   # controllers hashed into 64 folders
POLL_RANGE = 1000         # consecutive poll ids per folder (recent polls share folders)
RUN_RANGE = 16            # consecutive run ids per folder


def log_batch(rows: DataFrame, root: str, batch_id: int, schema: str) -> DataFrame:
    """Log the rows of a batch in the folders of their ``BUCKET``, and return them as logged.

    What a job asks of its batch later is answered by a few columns of the log.
    So the arriving files are read once, and no batch is held in memory.
    """
    part = store.append_batch(rows, root, batch_id, partition_by=[BUCKET])
    return rows.sparkSession.read.schema(f"{schema}, {BUCKET} bigint").parquet(part)


def hash_bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def range_bucket(col: str, width: int):
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")


# A log is compacted into one base once this many batch parts follow its last base.
COMPACT_AFTER = 64


def compact_if_long(spark: SparkSession, root: str, schema: str, partition: str | None = None,
                    bucket=None, reduce=None) -> None:
    """Compact a batch-tagged log when many parts have accumulated since its base."""
    _, parts = store.live_parts(spark, root)
    if len(parts) >= COMPACT_AFTER:
        store.compact_batches(spark, root, schema, partition, bucket, reduce)


def newest_per_key(keys: list[str]):
    """Reducer for keyed result logs: each key's row of its newest batch, tombstones dropped.

    A later batch always has a greater batch id, so older rows of a key can
    never be read again.
    """
    def reduce(results: DataFrame) -> DataFrame:
        newest = F.max(BATCH).over(Window.partitionBy(*keys))
        return (results.withColumn("_newest", newest)
                .where((F.col(BATCH) == F.col("_newest")) & ~F.col(DELETED)).drop("_newest"))
    return reduce


def newest_batch_rows(results: DataFrame, group: list[str]) -> DataFrame:
    """The rows that each group got from its newest batch; a large group stays spread over tasks."""
    newest = results.groupBy(*group).agg(F.max(BATCH).alias(BATCH))
    return results.join(newest, [*group, BATCH]).select(*results.columns)


def newest_batch_of(group: list[str]):
    """Reducer for result logs rewritten per group: the rows of each group's newest batch.

    The newest batch's tombstone marker is kept, so a group whose rows all
    disappeared stays empty.
    """
    return lambda results: newest_batch_rows(results, group)


def touched_buckets(batch: DataFrame) -> list:
    """Bucket ids present in a batch (at most the number of bucket folders)."""
    return [r[0] for r in batch.select(BUCKET).distinct().collect()]


def latest_per_key(results: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest batch per key, tombstones removed."""
    newest = F.max_by(F.struct(*[c for c in results.columns if c not in keys]), F.col(BATCH))
    resolved = results.groupBy(*keys).agg(newest.alias("r")).select(*keys, "r.*")
    return resolved.where(~F.col(DELETED)).drop(BATCH, DELETED)


def latest_batch_groups(results: DataFrame, group: list[str]) -> DataFrame:
    """All rows of the newest batch of each group (a group is rewritten as a whole)."""
    return newest_batch_rows(results, group).where(~F.col(DELETED)).drop(BATCH, DELETED)


# ---------------------------------------------------------------------------
# Daily sales statistics over the packed export


DELIVERY_COLUMNS = ["row_key", "version_ts", "version_hash", "sale_day", "member_no", "amount",
                    "spend_store", "reason", "bad_cells"]
DELIVERY_SCHEMA = ("row_key string, version_ts bigint, version_hash bigint, sale_day string, "
                   "member_no string, amount string, spend_store string, reason string, "
                   "bad_cells string")


def deliveries(packed: DataFrame) -> DataFrame:
    """Each delivery of a row key, projected to a sale with its version.

    Identical repeats are kept here; every reader picks one row per version.
    """
    parsed = P.parse_records(packed)
    payload = P.sales_payload()
    return parsed.select("row_key", "version_ts", "version_hash",
                         *[c.alias(n) for n, c in payload.items()])


def current_versions(log: DataFrame) -> DataFrame:
    """Newest delivery per row key among logged deliveries."""
    return P.latest_versions(log, {c: F.col(c) for c in DELIVERY_COLUMNS if c != "row_key"})



def sales_stream_handler(spark: SparkSession, state: str) -> Callable[[DataFrame, int], None]:
    """Batch handler of the daily statistics stream.

    Deliveries are logged in folders by a hash of their sale day.  A batch
    recomputes every day that any delivery of its row keys names (a re-export
    can move a sale from one day to another):

    1. the affected days come from a narrow scan (``row_key, sale_day``);
    2. the row keys with a delivery on those days come from the affected day
       folders only;
    3. their newest version is decided on the narrow ``(row_key, version)``
       columns; the winning rows are read from the affected day folders.
    """
    log_root, stats_root, quarantine_root = f"{state}/deliveries", f"{state}/daily", f"{state}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = deliveries(batch).withColumn(BUCKET, hash_bucket("sale_day", DAY_BUCKETS))
        batch_keys = log_batch(incoming, log_root, batch_id, DELIVERY_SCHEMA).select("row_key").distinct()
        log = store.read_batches(spark, log_root, DELIVERY_SCHEMA, BUCKET)
        days = (log.select("row_key", "sale_day").join(batch_keys, "row_key", "left_semi")
                .select("sale_day").distinct()
                .withColumn(BUCKET, hash_bucket("sale_day", DAY_BUCKETS)).persist())
        buckets = touched_buckets(days)
        day_list = days.select("sale_day")
        on_days = (store.read_batches(spark, log_root, DELIVERY_SCHEMA, BUCKET, buckets)
                   .join(day_list, "sale_day", "left_semi"))
        relevant = on_days.select("row_key").distinct()
        winners = (log.select("row_key", "version_ts", "version_hash")
                   .join(relevant, "row_key", "left_semi")
                   .groupBy("row_key")
                   .agg(F.max(F.struct("version_ts", "version_hash")).alias("w"))
                   .select(F.col("row_key").alias("w_key"), F.col("w.version_ts").alias("w_ts"),
                           F.col("w.version_hash").alias("w_hash")))
        # a delivery without any timestamp has a null version: compare null-safely
        same_version = ((F.col("row_key") == F.col("w_key"))
                        & F.col("version_ts").eqNullSafe(F.col("w_ts"))
                        & (F.col("version_hash") == F.col("w_hash")))
        current = (on_days.join(winners, same_version)
                   .drop("w_key", "w_ts", "w_hash")
                   .dropDuplicates(["row_key"])
                   .persist())
        stats = S.daily_stats(current.where(F.col("reason").isNull()))
        result = (days.select("sale_day").join(stats, "sale_day", "left")
                  .withColumn(DELETED, F.col("txn_count").isNull())
                  .withColumn(BATCH, F.lit(batch_id).cast("bigint")))
        store.append_batch(result, stats_root, batch_id)
        quarantine = (current.join(batch_keys, "row_key", "left_semi")
                      .select("row_key", "reason", F.col("bad_cells").alias("cells"),
                              F.col("reason").isNull().alias(DELETED),
                              F.lit(batch_id).cast("bigint").alias(BATCH)))
        store.append_batch(quarantine, quarantine_root, batch_id)
        current.unpersist()
        days.unpersist()
        # a superseded delivery can never become the newest again: keep current versions only
        compact_if_long(spark, log_root, DELIVERY_SCHEMA, BUCKET, hash_bucket("sale_day", DAY_BUCKETS),
                        current_versions)
        compact_if_long(spark, stats_root, DAILY_RESULT_SCHEMA, reduce=newest_per_key(["sale_day"]))
        compact_if_long(spark, quarantine_root, QUARANTINE_RESULT_SCHEMA, reduce=newest_per_key(["row_key"]))

    return handle


DAILY_RESULT_SCHEMA = ("sale_day string, txn_count bigint, total_amount double, member_count bigint, "
                       f"{DELETED} boolean, {BATCH} bigint")
QUARANTINE_RESULT_SCHEMA = f"row_key string, reason string, cells string, {DELETED} boolean, {BATCH} bigint"


def run_daily_sales_stream(spark: SparkSession, source: str, state: str, **stream_options) -> None:
    """Keep the daily statistics at ``state`` current over packed files arriving at ``source``."""
    run_stream(spark, source, SCHEMAS["packed_sales"], sales_stream_handler(spark, state),
               f"{state}/checkpoint", **stream_options)


def stored_daily_stats(spark: SparkSession, state: str) -> DataFrame:
    return latest_per_key(store.read_batches(spark, f"{state}/daily", DAILY_RESULT_SCHEMA), ["sale_day"])


def stored_sales_quarantine(spark: SparkSession, state: str) -> DataFrame:
    return latest_per_key(store.read_batches(spark, f"{state}/quarantine", QUARANTINE_RESULT_SCHEMA),
                          ["row_key"])


def daily_sales_stats_stream(spark: SparkSession, data_dir: str, state: str | None = None, **stream_options) -> DataFrame:
    """The flagship kept current by a stream over the packed export."""
    state = state or run_dir(spark, "daily_sales_stream")
    run_daily_sales_stream(spark, exact_glob(table_path(data_dir, "packed_sales")), state, **stream_options)
    return stored_daily_stats(spark, state)


# ---------------------------------------------------------------------------
# Merging export batches into the stored typed sales table

# Stored tables merged by row key are split into this many folders by a hash
# of the row key; a merge rewrites only the folders its keys fall in.
ROW_KEY_BUCKETS = 64
TABLE_SCHEMA = DELIVERY_SCHEMA + ", state string"


def merge_sales_batch(spark: SparkSession, table_root: str, packed_batch: DataFrame) -> str:
    """Merge a batch of packed records into the stored sales table by row key.

    The stored table keeps the newest delivery of every row key seen so far
    (bad ones too, under ``state=quarantined``, so that an older good delivery
    cannot replace a newer bad one).  Only the row-key buckets the batch
    touches are read, merged and written again (copy-on-write per bucket);
    applying a batch twice gives the same table.
    """
    incoming = (deliveries(packed_batch)
                .withColumn(BUCKET, hash_bucket("row_key", ROW_KEY_BUCKETS)).persist())
    buckets = touched_buckets(incoming)
    stored = store.read_buckets(spark, table_root, TABLE_SCHEMA, BUCKET, buckets).select(*DELIVERY_COLUMNS)
    merged = current_versions(stored.unionByName(incoming.drop(BUCKET)))
    state = F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantined"))
    out = merged.withColumn("state", state).withColumn(BUCKET, hash_bucket("row_key", ROW_KEY_BUCKETS))
    path = store.replace_buckets(out, table_root, BUCKET, buckets)
    incoming.unpersist()
    return path


def stored_sales_table(spark: SparkSession, table_root: str) -> DataFrame:
    return (store.read_buckets(spark, table_root, TABLE_SCHEMA, BUCKET).where(F.col("state") == "ok")
            .select("row_key", "sale_day", "member_no",
                    F.col("amount").cast(AMOUNT_TYPE).cast("double").alias("amount"), "spend_store"))


def sales_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export by row key into an empty stored table."""
    root = f"{run_dir(spark, 'sales_upsert')}/sales"
    packed = read_table(spark, data_dir, "packed_sales")
    merge_sales_batch(spark, root, packed)
    return stored_sales_table(spark, root)


# ---------------------------------------------------------------------------
# Merging cell batches into the stored document collection


DOC_SCHEMA = ("row_key string, sold_at timestamp, amount double, amount_exact string, "
              "card_store string, fields map<string,string>, reason string")


def merge_cell_batch(spark: SparkSession, root: str, cells_batch: DataFrame) -> str:
    """Merge a batch of dump cells into the stored document collection by row key.

    The cells seen so far are logged in row-key buckets; every row key of the
    batch is rebuilt from all of its logged cells (read from the touched
    buckets only) and replaces its previous document, or removes it when the
    rebuilt document is quarantined.  Only touched collection buckets are
    rewritten.  A batch that comes again changes nothing.
    """
    cells_root, docs_root = f"{root}/cells", f"{root}/collection"
    sales_cells = (C.cells_of(cells_batch, C.SALES_TABLE, "info")
                   .withColumn(BUCKET, hash_bucket("row_key", ROW_KEY_BUCKETS)).persist())
    store.append_batch(sales_cells, cells_root, store.next_batch(spark, cells_root), partition_by=[BUCKET])
    buckets = touched_buckets(sales_cells)
    logged = store.read_batches(spark, cells_root, SCHEMAS["sale_cells"], BUCKET, buckets)
    touched = sales_cells.select("row_key").distinct()
    rebuilt = C.sale_documents(logged.join(touched, "row_key", "left_semi"))
    stored = store.read_buckets(spark, docs_root, DOC_SCHEMA, BUCKET, buckets)
    kept = stored.join(touched, "row_key", "left_anti")
    merged = (kept.unionByName(rebuilt.where(F.col("reason").isNull()))
              .withColumn(BUCKET, hash_bucket("row_key", ROW_KEY_BUCKETS)))
    path = store.replace_buckets(merged, docs_root, BUCKET, buckets)
    sales_cells.unpersist()
    compact_if_long(spark, cells_root, SCHEMAS["sale_cells"], BUCKET, hash_bucket("row_key", ROW_KEY_BUCKETS),
                    DataFrame.distinct)
    return path


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    return (store.read_buckets(spark, f"{root}/collection", DOC_SCHEMA, BUCKET)
            .select("row_key", "sold_at", "amount", "card_store", "fields"))


def document_collection_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cell dump by row key into an empty collection."""
    root = run_dir(spark, "document_upsert")
    cells = read_table(spark, data_dir, "sale_cells")
    merge_cell_batch(spark, root, cells)
    return stored_documents(spark, root)


# ---------------------------------------------------------------------------
# Access-point site status and outage episodes over arriving walks


SITE_RESULT_SCHEMA = ("poll_id bigint, site string, polled_at timestamp, online bigint, offline bigint, "
                      f"offline_aps string, {DELETED} boolean, {BATCH} bigint")


def ap_status_handler(spark: SparkSession, state: str, sites: DataFrame):
    walk_root, result_root = f"{state}/walk", f"{state}/site_status"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = log_batch(batch.withColumn(BUCKET, range_bucket("poll_id", POLL_RANGE)), walk_root, batch_id, SCHEMAS["ap_walk"])
        walk = store.read_batches(spark, walk_root, SCHEMAS["ap_walk"], BUCKET, touched_buckets(rows))
        polls = rows.select("poll_id").distinct()
        status = W.site_status(walk.join(polls, "poll_id", "left_semi"), sites)
        store.append_batch(status.select("poll_id", "site", "polled_at", "online", "offline", "offline_aps",
                                         F.lit(False).alias(DELETED),
                                         F.lit(batch_id).cast("bigint").alias(BATCH)),
                           result_root, batch_id)
        compact_if_long(spark, walk_root, SCHEMAS["ap_walk"], BUCKET, range_bucket("poll_id", POLL_RANGE),
                        DataFrame.distinct)
        compact_if_long(spark, result_root, SITE_RESULT_SCHEMA, reduce=newest_per_key(["poll_id", "site"]))

    return handle


def run_ap_status_stream(spark: SparkSession, source: str, sites: DataFrame, state: str,
                         **stream_options) -> None:
    run_stream(spark, source, SCHEMAS["ap_walk"], ap_status_handler(spark, state, sites),
               f"{state}/checkpoint", **stream_options)


def stored_site_status(spark: SparkSession, state: str) -> DataFrame:
    results = store.read_batches(spark, f"{state}/site_status", SITE_RESULT_SCHEMA)
    return latest_per_key(results, ["poll_id", "site"]).select(
        "poll_id", "polled_at", "site", "online", "offline", "offline_aps")


def ap_status_stream(spark: SparkSession, data_dir: str, state: str | None = None, **stream_options) -> DataFrame:
    """Site availability recomputed per poll as walks arrive."""
    state = state or run_dir(spark, "ap_status_stream")
    run_ap_status_stream(spark, exact_glob(table_path(data_dir, "ap_walk")),
                         read_table(spark, data_dir, "ap_sites"), state, **stream_options)
    return stored_site_status(spark, state)


EPISODE_RESULT_SCHEMA = ("controller string, ap_name string, started_at timestamp, ended_at timestamp, "
                         f"polls bigint, {DELETED} boolean, {BATCH} bigint")
# Per-access-point state: the AP's offline flag in each poll, plus one marker
# row per poll (no ap_name) so that polls without access points still count.
OBSERVATION_SCHEMA = ("controller string, poll_id bigint, polled_at timestamp, ap_name string, "
                      f"offline boolean, {BATCH} bigint")


def episodes_handler(spark: SparkSession, state: str):
    """Batch handler of the outage-episode stream.

    Raw walk rows are logged by poll-id range; the polls of the batch are
    turned (from all their logged rows, so a poll split across batches is
    whole) into per-access-point observations, which are logged by controller
    bucket and replace earlier observations of the same poll.  Episodes of the
    controllers the batch touches are then recomputed from the observations:
    a late poll can split or join episodes of any access point of its
    controller, including those absent from it.
    """
    walk_root, obs_root, result_root = f"{state}/walk", f"{state}/ap_polls", f"{state}/episodes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = log_batch(batch.withColumn(BUCKET, range_bucket("poll_id", POLL_RANGE)), walk_root, batch_id, SCHEMAS["ap_walk"])
        polls = rows.select("poll_id").distinct()
        walk = (store.read_batches(spark, walk_root, SCHEMAS["ap_walk"], BUCKET, touched_buckets(rows))
                .join(polls, "poll_id", "left_semi"))
        observed = W.ap_poll_states(walk).select("controller", "poll_id", "polled_at", "ap_name", "offline")
        markers = W.controller_polls(walk).select(
            "controller", "poll_id", "polled_at", F.lit(None).cast("string").alias("ap_name"),
            F.lit(None).cast("boolean").alias("offline"))
        observations = (observed.unionByName(markers)
                        .withColumn(BATCH, F.lit(batch_id).cast("bigint"))
                        .withColumn(BUCKET, hash_bucket("controller", CONTROLLER_BUCKETS)).persist())
        store.append_batch(observations, obs_root, batch_id, partition_by=[BUCKET])
        controllers = observations.select("controller").distinct()
        logged = (store.read_batches(spark, obs_root, OBSERVATION_SCHEMA, BUCKET, touched_buckets(observations))
                  .join(controllers, "controller", "left_semi"))
        newest = F.max(BATCH).over(Window.partitionBy("controller", "poll_id"))
        current = logged.withColumn("_newest", newest).where(F.col(BATCH) == F.col("_newest"))
        episodes = W.episodes_from_states(
            current.where(F.col("ap_name").isNotNull()),
            current.where(F.col("ap_name").isNull()).select("controller", "poll_id", "polled_at"))
        # one marker row per recomputed controller, so that a controller whose
        # episodes all disappeared still replaces its earlier rows
        ended = controllers.select("controller", F.lit(None).cast("string").alias("ap_name"),
                                   F.lit(None).cast("timestamp").alias("started_at"),
                                   F.lit(None).cast("timestamp").alias("ended_at"),
                                   F.lit(None).cast("bigint").alias("polls"),
                                   F.lit(True).alias(DELETED))
        result = episodes.select("controller", "ap_name", "started_at", "ended_at", "polls",
                                 F.lit(False).alias(DELETED)).unionByName(ended)
        store.append_batch(result.withColumn(BATCH, F.lit(batch_id).cast("bigint")), result_root, batch_id)
        observations.unpersist()
        compact_if_long(spark, walk_root, SCHEMAS["ap_walk"], BUCKET, range_bucket("poll_id", POLL_RANGE),
                        DataFrame.distinct)
        compact_if_long(spark, obs_root, OBSERVATION_SCHEMA, BUCKET, hash_bucket("controller", CONTROLLER_BUCKETS),
                        newest_batch_of(["controller", "poll_id"]))
        compact_if_long(spark, result_root, EPISODE_RESULT_SCHEMA, reduce=newest_batch_of(["controller"]))

    return handle


def run_episodes_stream(spark: SparkSession, source: str, state: str, **stream_options) -> None:
    run_stream(spark, source, SCHEMAS["ap_walk"], episodes_handler(spark, state),
               f"{state}/checkpoint", **stream_options)


def stored_episodes(spark: SparkSession, state: str) -> DataFrame:
    results = store.read_batches(spark, f"{state}/episodes", EPISODE_RESULT_SCHEMA)
    return latest_batch_groups(results, ["controller"])


def ap_offline_episodes_stream(spark: SparkSession, data_dir: str, state: str | None = None, **stream_options) -> DataFrame:
    """Outage episodes per access point kept current as walks arrive."""
    state = state or run_dir(spark, "ap_episodes_stream")
    run_episodes_stream(spark, exact_glob(table_path(data_dir, "ap_walk")), state, **stream_options)
    return stored_episodes(spark, state)


# ---------------------------------------------------------------------------
# Nightly backup log over arriving attempt records


RUN_RESULT_SCHEMA = ("run_id bigint, run_at timestamp, succeeded string, failed string, n_succeeded bigint, "
                     f"n_failed bigint, {DELETED} boolean, {BATCH} bigint")


def backup_log_handler(spark: SparkSession, state: str, hosts: DataFrame):
    attempts_root, result_root = f"{state}/attempts", f"{state}/backup_log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = log_batch(batch.withColumn(BUCKET, range_bucket("run_id", RUN_RANGE)), attempts_root, batch_id,
                         SCHEMAS["backup_attempts"])
        attempts = store.read_batches(spark, attempts_root, SCHEMAS["backup_attempts"], BUCKET,
                                      touched_buckets(rows))
        runs = rows.select("run_id").distinct()
        summary = INV.run_summary(hosts, attempts.join(runs, "run_id", "left_semi"))
        store.append_batch(summary.select("*", F.lit(False).alias(DELETED),
                                          F.lit(batch_id).cast("bigint").alias(BATCH)),
                           result_root, batch_id)
        compact_if_long(spark, attempts_root, SCHEMAS["backup_attempts"], BUCKET, range_bucket("run_id", RUN_RANGE),
                        DataFrame.distinct)
        compact_if_long(spark, result_root, RUN_RESULT_SCHEMA, reduce=newest_per_key(["run_id"]))

    return handle


def run_backup_log_stream(spark: SparkSession, source: str, hosts: DataFrame, state: str,
                          **stream_options) -> None:
    run_stream(spark, source, SCHEMAS["backup_attempts"], backup_log_handler(spark, state, hosts),
               f"{state}/checkpoint", **stream_options)


def stored_backup_log(spark: SparkSession, state: str) -> DataFrame:
    return latest_per_key(store.read_batches(spark, f"{state}/backup_log", RUN_RESULT_SCHEMA), ["run_id"])


def backup_run_log_stream(spark: SparkSession, data_dir: str, state: str | None = None, **stream_options) -> DataFrame:
    """Nightly backup summaries kept current as attempt records arrive."""
    state = state or run_dir(spark, "backup_log_stream")
    hosts = INV.parse_host_lines(read_table(spark, data_dir, "host_lines"))
    run_backup_log_stream(spark, exact_glob(table_path(data_dir, "backup_attempts")), hosts, state, **stream_options)
    return stored_backup_log(spark, state)
