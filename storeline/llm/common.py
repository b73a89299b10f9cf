"""Reading documents and keeping intermediate tables, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeline.session import run_dir

# Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared working folder and return the written table.

    Cuts the plan's lineage in a way that survives the loss of an executor.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def columns_of(docs: DataFrame, names: list[str] | None = None) -> list[Column]:
    """The columns of ``docs`` (or those named), whatever signs their names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in names or docs.columns]


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's decimal text modulo ``modulus`` (null id: null)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def map_texts(docs: DataFrame, function, added: str, keep: list[str] | None = None,
              text: Column | None = None) -> DataFrame:
    """Run ``function`` over Arrow batches of ``row`` (the columns to keep) and ``text``.

    The result has ``row`` and the ``added`` columns (a DDL string).  Kept
    columns travel inside ``row``, so their names never clash with new ones.
    """
    rows = docs.select(F.struct(*columns_of(docs, keep)).alias("row"), (F.col("text") if text is None else text).alias("text"))
    schema = StructType([rows.schema["row"], *StructType.fromDDL(added)])
    return rows.mapInArrow(function, schema)
