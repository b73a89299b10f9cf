"""Readers for exports of the wide-column store and the document store.

Readers take a Spark data source ``format`` and its ``options`` so that the
same job runs over Parquet, ORC or JSON exports, or over a connector's source
name where one is installed.  A declared schema is always applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.sources.tables import SCHEMAS

# Layout of a document-store export: one JSON document per line.
DOCUMENT_EXPORT_SCHEMA = ("row_key string, sold_at timestamp, amount double, card_store string, "
                          "fields map<string,string>")


def read_export(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                **options: str) -> DataFrame:
    """Read an export with a declared schema from any Spark data source."""
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def scan_packed_rows(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Full scan of a packed wide-column export: one record per row key (``row_key, cells``)."""
    return read_export(spark, path, SCHEMAS["packed_sales"], fmt, **options)


def scan_cells(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Full scan of a cell-per-row dump (``table_name, row_key, family, qualifier, value, cell_ts, pos``)."""
    return read_export(spark, path, SCHEMAS["sale_cells"], fmt, **options)


def scan_documents(spark: SparkSession, path: str, fmt: str = "json", **options: str) -> DataFrame:
    """Read a named document collection exported as JSON lines (or another format)."""
    return read_export(spark, path, DOCUMENT_EXPORT_SCHEMA, fmt, **options)


def address_list(spark: SparkSession, list_name: str, addresses: list[str]) -> DataFrame:
    """An address list given as values (``list_name, line_no, line``), numbered from 1."""
    rows = [(list_name, i + 1, a) for i, a in enumerate(addresses)]
    return spark.createDataFrame(rows, "list_name string, line_no bigint, line string")
