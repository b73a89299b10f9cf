"""Readers for line files: host lists, switch address lists and guest whitelists.

Line order matters in these lists (reports follow inventory order), and Spark
does not keep file order across splits, so the line number becomes data:
each file is read whole and its lines are numbered from 1.  These lists are
hand-kept inventories; exports too large to read as single files should
carry their own line numbers (as the ``host_lines`` and ``ip_lines`` tables do).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """``list_name, line_no, line`` for every line of the text files at ``path``.

    ``list_name`` is the file name without its extension; a trailing newline
    does not make an extra line; carriage returns stay in the line text.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.regexp_replace(F.col("_metadata.file_name"), r"\.[^.]*$", "").alias("list_name"),
        F.regexp_replace(F.col("value"), r"\n$", "").alias("text"))
    return files.select(
        "list_name",
        F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "line")).select(
        "list_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
