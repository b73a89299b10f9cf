"""Streams and merges over split, late and repeated batches equal the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from storeline.operators import cells as C
from storeline.operators import inventory as INV
from storeline.operators import wlan as W
from storeline.plans import documents, sales
from storeline.sources import store
from storeline.sources.tables import SCHEMAS, read_table
from storeline.streaming import jobs

from .helpers import rows_of


def write_batches(df, folder, splits):
    """Write each filtered part of ``df`` as its own Parquet folder under ``folder``."""
    for i, cond in enumerate(splits):
        df.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"b{i:03d}"))


def stream_source(folder):
    return os.path.join(folder, "b*")


def test_daily_sales_stream_equals_batch(spark, sf001, scratch):
    packed = read_table(spark, sf001, "packed_sales")
    bucket = F.pmod(F.xxhash64("row_key"), F.lit(3))
    src, state = f"{scratch}/in", f"{scratch}/state"
    # first two parts, then a restart that sees a third part, a repeat and a late copy
    write_batches(packed, src, [bucket == 0, bucket == 1])
    jobs.run_daily_sales_stream(spark, stream_source(src), state, max_files_per_trigger=1)
    write_batches(packed, src + "_late", [bucket == 2, bucket == 1, F.lit(True)])
    for name in os.listdir(src + "_late"):
        os.rename(os.path.join(src + "_late", name), os.path.join(src, "b1" + name))
    jobs.run_daily_sales_stream(spark, stream_source(src), state, max_files_per_trigger=1)
    assert rows_of(jobs.stored_daily_stats(spark, state)) == rows_of(sales.daily_sales_stats(spark, sf001))
    assert rows_of(jobs.stored_sales_quarantine(spark, state)) == rows_of(sales.sales_quarantine(spark, sf001))


def test_stream_holds_no_batch_in_memory(spark, scratch):
    spark.createDataFrame([("a", "{}")], SCHEMAS["packed_sales"]).write.parquet(f"{scratch}/in/b0")
    seen = []
    jobs.run_stream(spark, stream_source(f"{scratch}/in"), SCHEMAS["packed_sales"],
                    lambda batch, _: seen.append((batch.count(), batch.is_cached, batch.storageLevel.useMemory)), f"{scratch}/checkpoint")
    assert seen == [(1, False, False)]


def test_replayed_batch_changes_nothing(spark, sf001, scratch):
    packed = read_table(spark, sf001, "packed_sales")
    state = f"{scratch}/state"
    handle = jobs.sales_stream_handler(spark, state)
    handle(packed, 0)
    before = rows_of(jobs.stored_daily_stats(spark, state))
    handle(packed, 0)
    assert rows_of(jobs.stored_daily_stats(spark, state)) == before


def test_ap_status_stream_with_split_polls(spark, sf001, scratch):
    walk = read_table(spark, sf001, "ap_walk")
    src, state = f"{scratch}/in", f"{scratch}/state"
    # names and statuses of one poll arrive in different batches; a poll arrives twice
    write_batches(walk, src, [F.col("metric") == "name", F.col("metric") == "status",
                              F.col("poll_id") == F.lit(walk.agg(F.min("poll_id")).collect()[0][0])])
    sites = read_table(spark, sf001, "ap_sites")
    jobs.run_ap_status_stream(spark, stream_source(src), sites, state, max_files_per_trigger=1)
    expected = W.site_status(walk, sites).select("poll_id", "polled_at", "site", "online", "offline",
                                                 "offline_aps")
    assert rows_of(jobs.stored_site_status(spark, state)) == rows_of(expected)


def test_episode_stream_with_late_polls(spark, sf001, scratch):
    walk = read_table(spark, sf001, "ap_walk")
    polls = [r[0] for r in walk.select("poll_id").distinct().orderBy("poll_id").collect()]
    middle = polls[len(polls) // 2]
    src, state = f"{scratch}/in", f"{scratch}/state"
    write_batches(walk, src, [F.col("poll_id") < middle, F.col("poll_id") > middle, F.col("poll_id") == middle])
    jobs.run_episodes_stream(spark, stream_source(src), state, max_files_per_trigger=1)
    assert rows_of(jobs.stored_episodes(spark, state)) == rows_of(W.offline_episodes(walk))


def test_backup_log_stream_with_split_runs(spark, sf001, scratch):
    attempts = read_table(spark, sf001, "backup_attempts")
    hosts = INV.parse_host_lines(read_table(spark, sf001, "host_lines"))
    src, state = f"{scratch}/in", f"{scratch}/state"
    write_batches(attempts, src, [F.col("line_no") % 2 == 0, F.col("line_no") % 2 == 1, F.col("run_id") == 1])
    jobs.run_backup_log_stream(spark, stream_source(src), hosts, state, max_files_per_trigger=1)
    assert rows_of(jobs.stored_backup_log(spark, state)) == rows_of(INV.run_summary(hosts, attempts))


def test_sales_upsert_in_batches_equals_projection(spark, sf001, scratch):
    packed = read_table(spark, sf001, "packed_sales")
    root = f"{scratch}/table"
    bucket = F.pmod(F.xxhash64("cells"), F.lit(3))
    for part in (bucket == 2, bucket == 0, bucket == 1, bucket == 0):
        jobs.merge_sales_batch(spark, root, packed.where(part))
    assert rows_of(jobs.stored_sales_table(spark, root)) == rows_of(sales.sales_project(spark, sf001))


def test_document_upsert_with_rows_spanning_batches(spark, sf001, scratch):
    cells = read_table(spark, sf001, "sale_cells")
    root = f"{scratch}/docs"
    for batch_id, part in enumerate((F.col("pos") % 2 == 1, F.col("pos") % 2 == 0, F.col("pos") % 2 == 0)):
        jobs.merge_cell_batch(spark, root, cells.where(part))
    expected = documents.sales_cells_to_documents(spark, sf001)
    assert rows_of(jobs.stored_documents(spark, root)) == rows_of(expected)


def test_replace_and_append_sinks(spark, scratch):
    df = spark.range(5)
    root = f"{scratch}/t"
    store.replace(df, root)
    store.replace(df, root)
    assert store.read_current(spark, root).count() == 5
    store.append(df, f"{scratch}/a")
    store.append(df, f"{scratch}/a")
    assert store.read_appended(spark, f"{scratch}/a", "id bigint").count() == 10


def test_purge_keeps_documents_whose_condition_is_null(spark, sf001, scratch):
    cells = read_table(spark, sf001, "sale_cells")
    root = f"{scratch}/collection"
    documents.load_documents(spark, cells, root)
    before = documents.read_documents(spark, store.current_path(spark, root))
    path = documents.purge_where(spark, root, "card_store = '9998'")
    after = documents.read_documents(spark, path)
    assert after.where("card_store = '9998'").count() == 0
    assert after.count() == before.where("card_store IS NULL OR card_store <> '9998'").count()
    assert documents.read_documents(spark, documents.purge_where(spark, root, None)).count() == 0


def test_row_fields_last_position_wins(spark):
    rows = [("sellday", "k", "info", "q", "old", None, 1), ("sellday", "k", "info", "q", "new", None, 5),
            ("sellday", "k", "info", "q", "new", None, 5), ("sellday", "k", "info", "", "", None, 2)]
    cells = spark.createDataFrame(rows, "table_name string, row_key string, family string, qualifier string, "
                                        "value string, cell_ts timestamp, pos int")
    assert C.row_fields(cells).collect()[0]["fields"] == {"info:q": "new", "info:": ""}


def test_document_merge_removes_a_document_that_becomes_quarantined(spark, scratch):
    # made-up cells; the later amount is deliberately unreadable
    schema = ("table_name string, row_key string, family string, qualifier string, value string, "
              "cell_ts timestamp, pos int")
    first = spark.createDataFrame([("sellday", "k", "info", "cdmselldate", "2025-01-02 03:04:05.0", None, 0),
                                   ("sellday", "k", "info", "cdmxfje", "1.00", None, 1)], schema)
    later = spark.createDataFrame([("sellday", "k", "info", "cdmxfje", "oops", None, 2)], schema)
    root = f"{scratch}/docs"
    jobs.merge_cell_batch(spark, root, first)
    assert jobs.stored_documents(spark, root).count() == 1
    jobs.merge_cell_batch(spark, root, later)
    assert jobs.stored_documents(spark, root).count() == 0


def test_episode_stream_with_split_and_repeated_polls(spark, sf001, scratch):
    walk = read_table(spark, sf001, "ap_walk")
    polls = [r[0] for r in walk.select("poll_id").distinct().orderBy("poll_id").collect()]
    middle = polls[len(polls) // 2]
    src, state = f"{scratch}/in", f"{scratch}/state"
    write_batches(walk, src, [
        (F.col("poll_id") < middle) & (F.col("metric") == "name"),
        F.col("poll_id") > middle,
        (F.col("poll_id") < middle) & (F.col("metric") == "status"),
        F.col("poll_id") == middle,
        F.col("poll_id") > middle])
    jobs.run_episodes_stream(spark, stream_source(src), state, max_files_per_trigger=1)
    assert rows_of(jobs.stored_episodes(spark, state)) == rows_of(W.offline_episodes(walk))


def test_compacted_log_reads_the_same_and_ignores_replays(spark, scratch):
    root = f"{scratch}/log"
    for batch_id in range(3):
        store.append_batch(spark.range(batch_id * 10, batch_id * 10 + 10), root, batch_id)
    assert store.compact_batches(spark, root, "id bigint") is not None
    store.append_batch(spark.range(100, 105), root, 3)
    store.append_batch(spark.range(500, 505), root, 1)  # a replay of an already compacted batch
    got = sorted(r[0] for r in store.read_batches(spark, root, "id bigint").collect())
    assert got == list(range(30)) + list(range(100, 105))


def test_streams_with_frequent_compaction_equal_batch(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_AFTER", 2)
    walk = read_table(spark, sf001, "ap_walk")
    polls = [r[0] for r in walk.select("poll_id").distinct().orderBy("poll_id").collect()]
    cuts = [polls[len(polls) * k // 4] for k in range(1, 4)]
    src, state = f"{scratch}/in", f"{scratch}/state"
    write_batches(walk, src, [F.col("poll_id") < cuts[0], F.col("poll_id") >= cuts[2],
                              (F.col("poll_id") >= cuts[0]) & (F.col("poll_id") < cuts[1]),
                              (F.col("poll_id") >= cuts[1]) & (F.col("poll_id") < cuts[2]),
                              F.col("poll_id") < cuts[0]])
    sites = read_table(spark, sf001, "ap_sites")
    jobs.run_ap_status_stream(spark, stream_source(src), sites, state + "/a", max_files_per_trigger=1)
    jobs.run_episodes_stream(spark, stream_source(src), state + "/e", max_files_per_trigger=1)
    expected = W.site_status(walk, sites).select("poll_id", "polled_at", "site", "online", "offline",
                                                 "offline_aps")
    assert rows_of(jobs.stored_site_status(spark, state + "/a")) == rows_of(expected)
    assert rows_of(jobs.stored_episodes(spark, state + "/e")) == rows_of(W.offline_episodes(walk))


def test_sales_backup_and_document_state_with_frequent_compaction(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_AFTER", 2)
    packed = read_table(spark, sf001, "packed_sales")
    bucket = F.pmod(F.xxhash64("row_key"), F.lit(3))
    write_batches(packed, f"{scratch}/p", [bucket == 0, bucket == 1, bucket == 2, bucket == 1])
    jobs.run_daily_sales_stream(spark, stream_source(f"{scratch}/p"), f"{scratch}/ps", max_files_per_trigger=1)
    assert rows_of(jobs.stored_daily_stats(spark, f"{scratch}/ps")) == rows_of(sales.daily_sales_stats(spark, sf001))
    attempts = read_table(spark, sf001, "backup_attempts")
    hosts = INV.parse_host_lines(read_table(spark, sf001, "host_lines"))
    write_batches(attempts, f"{scratch}/b", [F.col("line_no") % 3 == k for k in range(3)])
    jobs.run_backup_log_stream(spark, stream_source(f"{scratch}/b"), hosts, f"{scratch}/bs", max_files_per_trigger=1)
    assert rows_of(jobs.stored_backup_log(spark, f"{scratch}/bs")) == rows_of(INV.run_summary(hosts, attempts))
    cells = read_table(spark, sf001, "sale_cells")
    for k in (0, 1, 2, 0):
        jobs.merge_cell_batch(spark, f"{scratch}/d", cells.where(F.col("pos") % 3 == k))
    assert rows_of(jobs.stored_documents(spark, f"{scratch}/d")) == rows_of(
        documents.sales_cells_to_documents(spark, sf001))
