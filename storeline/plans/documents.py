"""Jobs over the cell-per-row dump: the sales document collection and its reports.

The collection is rebuilt from the ``sellday`` table's ``info`` cells: one
typed document per row key, quarantined when its amount or sale time cannot
be read.  Stored collections are versioned folders (see
:mod:`storeline.sources.store`): loading writes a new version and switches to
it only after the write committed, so "clear and reload" never loses the old
collection on failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import cells as C
from storeline.operators import documents as D
from storeline.operators import sales as S
from storeline.plans import sales
from storeline.session import run_dir, table_dir
from storeline.sources import exports, store
from storeline.sources.tables import read_table, table_path

DOCUMENT_COLUMNS = ["row_key", "sold_at", "amount", "card_store", "fields"]


def _state() -> Column:
    return F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantined"))


def load_documents(spark: SparkSession, cells: DataFrame, collection_root: str) -> str:
    """Replace the collection at ``collection_root`` with documents built from ``cells``.

    Valid documents and quarantined ones are written in one pass, split by
    ``state``; every valid document is written (no batch is dropped).
    """
    docs = C.sale_documents(cells).withColumn("state", _state())
    return store.replace(docs, collection_root, partition_by=["state"])


# Layout of a stored collection version (``state`` is the partition column).
STORED_SCHEMA = ("row_key string, sold_at timestamp, amount double, amount_exact string, "
                 "card_store string, fields map<string,string>, reason string, state string")


def read_documents(spark: SparkSession, version_path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(version_path).where(F.col("state") == "ok")


def documents(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    """Valid sales documents with the fields the reports read.

    They come from the stored ``collection`` where one is named, without the cell
    dump; otherwise they are built from the dump and not stored.
    """
    if collection:
        return read_documents(spark, store.current_path(spark, collection))
    docs = C.sale_documents(read_table(spark, data_dir, "sale_cells"), C.REPORT_FIELDS)
    return docs.where(F.col("reason").isNull())


def sales_cells_to_documents(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clear the document collection at ``target`` (by default a lasting one) and reload it from the cell dump."""
    path = load_documents(spark, read_table(spark, data_dir, "sale_cells"), table_dir(spark, "sale_documents", target))
    return read_documents(spark, path).select(*DOCUMENT_COLUMNS)


def doc_daily_totals(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    """Documents and exact amount per calendar day (year, month, day in UTC)."""
    return D.calendar_day_totals(documents(spark, data_dir, collection), by_store=False)


def card_store_daily_totals(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    """Documents and amount per calendar day and card-issuing store."""
    return D.calendar_day_totals(documents(spark, data_dir, collection))


def online_channel_daily_totals(spark: SparkSession, data_dir: str,
                                store_code: str = D.ONLINE_STORE, collection: str | None = None) -> DataFrame:
    """Daily documents and amount of cards issued by the online store."""
    return D.online_daily_totals(documents(spark, data_dir, collection), store_code)


def daily_rollup_refresh(spark: SparkSession, data_dir: str, target: str | None = None,
                         collection: str | None = None) -> DataFrame:
    """Rebuild the daily summary stored at ``target`` (by default a lasting one) with a real date per day."""
    rollup = D.daily_rollup(documents(spark, data_dir, collection))
    return spark.read.schema(rollup.schema).parquet(store.replace(rollup, table_dir(spark, "daily_rollup", target)))


def daily_summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both stored daily summaries and compare them date by date."""
    return D.summary_differences(sales.daily_sales_stats(spark, data_dir), daily_rollup_refresh(spark, data_dir))


def monthly_store_report(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    """Monthly sales of each store and of the company, from the stored ``collection``.

    Without one, the lasting collection is reloaded from the cell dump first.
    """
    return D.monthly_report(_stored_documents(spark, data_dir, collection))


def _stored_documents(spark: SparkSession, data_dir: str, collection: str | None) -> DataFrame:
    if collection:
        return documents(spark, data_dir, collection)
    root = table_dir(spark, "sale_documents")
    return read_documents(spark, load_documents(spark, read_table(spark, data_dir, "sale_cells"), root))


def member_card_activity(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    """What each member card bought and when, from the stored documents; unused cards included."""
    cards = C.member_cards(read_table(spark, data_dir, "sale_cells"))
    return C.card_activity(cards, _stored_documents(spark, data_dir, collection))


def wide_table_export(spark: SparkSession, data_dir: str, target: str | None = None, table_name: str = C.SALES_TABLE,
                      family: str = "info", fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Pack a table of the cell dump into one record per row key and replace the export at ``target`` with it.

    ``fmt`` is the data source of the dump, which is read from ``path`` if it is
    not the ``sale_cells`` table of the data folder.
    """
    cells = exports.scan_cells(spark, path or table_path(data_dir, "sale_cells"), fmt)
    rows = C.packed_rows(cells, table_name, family)
    return spark.read.schema(rows.schema).parquet(store.replace(rows, table_dir(spark, f"packed_{table_name}", target)))


def doc_store_counts(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    return D.store_counts(documents(spark, data_dir, collection))


def cross_store_sales(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    return D.cross_store(documents(spark, data_dir, collection))


def online_share_daily(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    return D.online_share(documents(spark, data_dir, collection))


def purge_where(spark: SparkSession, collection_root: str, condition: Column | str | None) -> str:
    """Delete the documents matching ``condition`` from a stored collection.

    The survivors are written as a new version and become current only after
    the write committed.  A document whose condition is null stays; without a
    condition every document is deleted.
    """
    current = read_documents(spark, store.current_path(spark, collection_root))
    if isinstance(condition, str):
        condition = F.expr(condition)
    keep = F.lit(False) if condition is None else ~F.coalesce(condition, F.lit(False))
    return store.replace(current.where(keep), collection_root, partition_by=["state"])


# Default purge condition: documents of cards issued by the online store.
ONLINE_CONDITION = f"card_store = '{D.ONLINE_STORE}'"


def document_purge_where(spark: SparkSession, data_dir: str,
                         condition: Column | str | None = ONLINE_CONDITION) -> DataFrame:
    """Load the collection, then delete the online-channel documents from it."""
    root = f"{run_dir(spark, 'sale_documents')}/collection"
    load_documents(spark, read_table(spark, data_dir, "sale_cells"), root)
    path = purge_where(spark, root, condition)
    return read_documents(spark, path).select("row_key", "sold_at", "amount", "card_store")


APPEND_SCHEMA = ("row_key string, sold_at timestamp, amount double, card_store string, "
                 "fields map<string,string>")


def append_documents(spark: SparkSession, docs: DataFrame, collection_root: str) -> str:
    """Insert the documents whose row key an append-only collection lacks, without replacing it."""
    return store.append_new(docs.select(*DOCUMENT_COLUMNS), collection_root, ["row_key"])


def document_append(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append the documents built from the cell dump to the collection at ``target`` (by default a new one)."""
    root = target or f"{run_dir(spark, 'sale_documents')}/appended"
    docs = C.sale_documents(read_table(spark, data_dir, "sale_cells")).where(F.col("reason").isNull())
    append_documents(spark, docs, root)
    return store.read_appended(spark, root, APPEND_SCHEMA)


def daily_sales_stats_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship daily statistics computed from the cell dump."""
    return S.daily_stats(C.sales_from_fields(read_table(spark, data_dir, "sale_cells")))


def member_card_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed member card table pivoted from the card rows; replaces the one at ``target`` (by default a lasting one)."""
    cards = C.member_cards(read_table(spark, data_dir, "sale_cells"))
    return spark.read.schema(cards.schema).parquet(store.replace(cards, table_dir(spark, "member_cards", target)))


def wide_table_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.table_listing(read_table(spark, data_dir, "sale_cells"))


def cell_qualifier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.qualifier_profile(read_table(spark, data_dir, "sale_cells"))
