"""Line-file and export readers (all list contents are made up for the tests)."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from storeline.operators import controller as CT
from storeline.operators import inventory as INV
from storeline.plans import documents
from storeline.sources import store
from storeline.sources.exports import scan_documents
from storeline.sources.lines import read_line_files

from .helpers import plain_rows, rows_of


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_line_files_keep_order_and_names(spark, scratch):
    write(scratch, "core.txt", "sw1   10.0.0.1   Y\r\n\tsw2 10.0.0.2\r\n\nsw3 10.0.0.3 Y\n")
    write(scratch, "edge.txt", "sw9 10.0.9.9 Y")
    lines = read_line_files(spark, scratch)
    assert rows_of(lines.where("list_name = 'core'")) == plain_rows([
        ("core", 1, "sw1   10.0.0.1   Y\r"), ("core", 2, "\tsw2 10.0.0.2\r"), ("core", 3, ""),
        ("core", 4, "sw3 10.0.0.3 Y")])
    hosts = INV.parse_host_lines(lines).where("enabled").select("list_name", "line_no", "host")
    assert rows_of(hosts) == plain_rows([("core", 1, "sw1"), ("core", 4, "sw3"), ("edge", 1, "sw9")])


def test_whitelist_file(spark, scratch):
    write(scratch, "guests.txt", "aa:bb\tnote\nCC-DD\n\n cc:dd \t x\n")
    entries = CT.whitelist_entries(read_line_files(spark, scratch))
    assert rows_of(entries) == plain_rows([(1, "aa:bb"), (2, "CC-DD"), (4, "cc:dd")])


def test_document_export_round_trip(spark, sf0001, scratch):
    docs = documents.sales_cells_to_documents(spark, sf0001)
    docs.write.json(f"{scratch}/export")
    assert rows_of(scan_documents(spark, f"{scratch}/export")) == rows_of(docs)


def test_command_line_lists_every_job():
    from storeline.__main__ import available_jobs
    jobs = available_jobs()
    assert {"daily_sales_stats", "ap_site_status", "daily_sales_stats_stream", "guest_access_history"} <= set(jobs)


def test_one_folder_is_written_by_several_tasks(spark, scratch):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64k")
    try:
        rows = spark.range(0, 60_000, 1, 6).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(1).alias("folder"))
        part = store.append_batch(rows, scratch, 0, ["folder"])
    finally:
        spark.conf.set(setting, before)
    assert len(glob.glob(f"{part}/folder=1/*.parquet")) > 1
    again = store.append_batch(rows.limit(5), scratch, 0, ["folder"])
    assert store.first_parts(spark, scratch) == [os.path.basename(part)] != [os.path.basename(again)]
    assert store.read_batches(spark, scratch, "id long, text string", "folder").count() == 60_000
