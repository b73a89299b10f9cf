"""Operators over the cell-per-row dump of the wide-column tables.

Input columns: ``table_name, row_key, family, qualifier, value, cell_ts, pos``.
Rows equal in ``(table_name, row_key, pos)`` are identical copies.

Folding a row into a document collects that row's cells (only the fields a
job reads are shipped); the profiles count cells with plain hash aggregates,
so a very wide row is spread over tasks and merged by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.text import AMOUNT_TYPE, amount_ok, exact_total, parse_sale_time, to_amount

SALES_TABLE = "sellday"
CARD_TABLE = "cardinfo"

# Keys of the document fields map: "<family>:<qualifier>".
SALE_TIME_KEY = "info:cdmselldate"
MEMBER_KEY = "info:cdmno"
AMOUNT_KEY = "info:cdmxfje"
SPEND_STORE_KEY = "info:cdmxfmktid"
CARD_STORE_KEY = "info:cdmkkmktid"


def cells_of(cells: DataFrame, table_name: str, family: str | None = None) -> DataFrame:
    """Cells of one table (and one family), filtered in the scan."""
    cond = F.col("table_name") == F.lit(table_name)
    if family is not None:
        cond = cond & (F.col("family") == F.lit(family))
    return cells.where(cond)


def distinct_cells(cells: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(table_name, row_key, pos)`` with ``columns`` (copies are identical).

    Grouping on every selected column keeps it a hash aggregate whose map-side
    part merges copies, and spreads the cells of a very wide row over tasks.
    """
    return cells.select("table_name", "row_key", "pos", *columns).distinct()


def row_fields(cells: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Fold each row's cells into ``fields``: ``family:qualifier`` -> value at the greatest pos.

    Identical copies collapse in ``collect_set``; for a repeated key the cell
    with the greatest position wins.  With ``keep`` (a list of
    ``family:qualifier`` keys) every other cell becomes one identical
    placeholder, which the map-side partial aggregate collapses: the row still
    exists, but its unused values are not shuffled.  Output: ``row_key, fields``.
    """
    key = F.concat_ws(":", "family", "qualifier")
    entry = F.struct(F.col("pos"), key.alias("key"), F.col("value"))
    if keep is not None:
        placeholder = F.struct(F.lit(-1).alias("pos"), F.lit(None).cast("string").alias("key"),
                               F.lit(None).cast("string").alias("value"))
        entry = F.when(key.isin(*keep), entry).otherwise(placeholder)
    newest_first = F.sort_array(F.collect_set(entry), asc=False)
    return (cells.groupBy("row_key")
            .agg(newest_first.alias("cells"))
            .select("row_key", fields_from_sorted(F.col("cells")).alias("fields")))


def fields_from_sorted(cells_desc: Column) -> Column:
    """Map of the first entry per key of an array sorted by position, newest first."""
    real = F.filter(cells_desc, lambda c: c["key"].isNotNull())
    keys = F.transform(real, lambda c: c["key"])
    first = F.filter(real, lambda c, i: F.array_position(keys, c["key"]) == i + 1)
    return F.map_from_entries(F.transform(first, lambda c: F.struct(c["key"], c["value"])))


def field(name: str) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(name))


# Fields the document reports read; the full documents keep every cell.
REPORT_FIELDS = (SALE_TIME_KEY, AMOUNT_KEY, CARD_STORE_KEY, SPEND_STORE_KEY)


def sale_documents(cells: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Typed sales documents of the sales table, with ``reason`` for quarantined ones.

    Columns: ``row_key, sold_at, amount, amount_exact, card_store, fields, reason``.
    A document needs a readable amount and a readable sale time.  With
    ``keep`` only those fields are shipped when rows are folded (a report that
    reads four fields does not shuffle the others); ``fields`` then holds just
    those keys.
    """
    rows = row_fields(cells_of(cells, SALES_TABLE, "info"), keep)
    amount_text = field(AMOUNT_KEY)
    sold_at = parse_sale_time(field(SALE_TIME_KEY))
    reason = (F.when(amount_text.isNull(), F.lit("missing_amount"))
              .when(~amount_ok(amount_text), F.lit("bad_amount"))
              .when(field(SALE_TIME_KEY).isNull(), F.lit("missing_time"))
              .when(sold_at.isNull(), F.lit("bad_time")))
    return rows.select(
        "row_key",
        sold_at.alias("sold_at"),
        to_amount(amount_text).cast("double").alias("amount"),
        to_amount(amount_text).alias("amount_exact"),
        field(CARD_STORE_KEY).alias("card_store"),
        "fields",
        reason.alias("reason"))


def sales_from_fields(cells: DataFrame) -> DataFrame:
    """Sales projected from the sales table's info cells, with the packed-export defaults.

    Columns: ``row_key, sale_day, member_no, amount, spend_store``; rows whose
    amount is present but unreadable are left out.
    """
    rows = row_fields(cells_of(cells, SALES_TABLE, "info"),
                      (SALE_TIME_KEY, MEMBER_KEY, AMOUNT_KEY, SPEND_STORE_KEY))
    amount_text = field(AMOUNT_KEY)
    return (rows
            .where(amount_text.isNull() | amount_ok(amount_text))
            .select("row_key",
                    F.coalesce(F.substring(field(SALE_TIME_KEY), 1, 10), F.lit("0")).alias("sale_day"),
                    F.coalesce(field(MEMBER_KEY), F.lit("0")).alias("member_no"),
                    F.coalesce(to_amount(amount_text), F.lit(0).cast(AMOUNT_TYPE)).alias("amount"),
                    F.coalesce(field(SPEND_STORE_KEY), F.lit("0")).alias("spend_store")))


def member_cards(cells: DataFrame) -> DataFrame:
    """Typed member card rows pivoted from the card table's cells."""
    rows = row_fields(cells_of(cells, CARD_TABLE),
                      ("base:cdmno", "base:cdmkkmktid", "base:cdmopendate", "base:cdmvipgrade", "ext:cdmremark"))
    return rows.select(
        "row_key",
        field("base:cdmno").alias("card_no"),
        field("base:cdmkkmktid").alias("issue_store"),
        parse_sale_time(field("base:cdmopendate")).alias("opened_at"),
        field("base:cdmvipgrade").alias("vip_grade"),
        field("ext:cdmremark").alias("remark"))


def packed_rows(cells: DataFrame, table_name: str = SALES_TABLE, family: str = "info") -> DataFrame:
    """One record per row key with its cells as JSON objects, one a line, in the order of their positions.

    This is the form that :mod:`storeline.operators.packed` reads.
    """
    written = F.floor(F.unix_micros("cell_ts") / 1000).cast("string")
    text = F.to_json(F.struct(F.col("row_key").alias("row"), "family", "qualifier", written.alias("timestamp"),
                              F.lit("Put").alias("type"), "value"))
    lines = F.array_sort(F.collect_set(F.struct("pos", text.alias("line"))))
    return (cells_of(cells, table_name, family).groupBy("row_key")
            .agg(F.array_join(F.transform(lines, lambda x: x["line"]), "\n").alias("cells")))


def card_activity(cards: DataFrame, documents: DataFrame) -> DataFrame:
    """Every member card with the number, exact amount and time range of its sales.

    Sales are added up per card first, so the walk-in card that a tenth of all
    sales name joins as one row.
    """
    used = documents.groupBy(field(MEMBER_KEY).alias("card_no")).agg(
        F.count(F.lit(1)).alias("txn_count"), exact_total(F.col("amount_exact")).alias("total_amount"),
        F.min("sold_at").alias("first_sale_at"), F.max("sold_at").alias("last_sale_at"))
    return (cards.join(used, "card_no", "left")
            .select("row_key", "card_no", "issue_store", "vip_grade", "opened_at", F.coalesce("txn_count", F.lit(0)).alias("txn_count"),
                    F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"), "first_sale_at", "last_sale_at"))


def table_listing(cells: DataFrame) -> DataFrame:
    """Rows and distinct cells per table and column family."""
    per_row = (distinct_cells(cells, "family")
               .groupBy("table_name", "family", "row_key")
               .agg(F.count(F.lit(1)).alias("n")))
    return per_row.groupBy("table_name", "family").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("n").cast("bigint").alias("cell_count"))


def qualifier_profile(cells: DataFrame) -> DataFrame:
    """Per qualifier: rows carrying it, cells, empty values and rows repeating it."""
    per_row = (distinct_cells(cells, "family", "qualifier", "value")
               .groupBy("table_name", "family", "qualifier", "row_key")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("value") == F.lit("")).alias("empty")))
    return per_row.groupBy("table_name", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("n").cast("bigint").alias("cell_count"),
        F.sum("empty").cast("bigint").alias("empty_values"),
        F.count_if(F.col("n") >= 2).alias("repeated_rows"))
