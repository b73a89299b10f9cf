"""Stored tables that never delete: replace, append and keyed-merge by versions.

Overwriting a Parquet folder in place removes the old files before the new ones
are committed, and reading a table while overwriting it destroys it.  Stored
tables here are folders of committed versions instead:

* ``replace`` writes the result into a new version folder; readers use the
  newest version that Spark committed (it has a ``_SUCCESS`` marker), so the
  switch happens only after the write succeeded and a failed write is ignored.
* ``append`` writes another committed part; readers union all parts.

Version names sort by commit time, so "newest" needs only a directory listing.
Nothing is ever removed; old versions are left to the operator's retention.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def committed_parts(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of committed child folders of ``root`` starting with ``prefix``, sorted."""
    fs, hroot = _fs_and_path(spark, root)
    if not fs.exists(hroot):
        return []
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def _stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def replace(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Store ``df`` as the new current version of the table at ``root``."""
    target = f"{root.rstrip('/')}/v-{_stamp()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def current_path(spark: SparkSession, root: str) -> str | None:
    parts = committed_parts(spark, root, "v-")
    return f"{root.rstrip('/')}/{parts[-1]}" if parts else None


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest committed version of a replaced table."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def append(df: DataFrame, root: str, tag: str | None = None,
           partition_by: list[str] | None = None) -> str:
    """Add ``df`` to the append-only table at ``root`` as one committed part."""
    name = f"a-{tag}-{_stamp()}" if tag else f"a-{_stamp()}"
    target = f"{root.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_appended(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed parts of an append-only table (empty when none)."""
    parts = committed_parts(spark, root, "a-")
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root.rstrip('/')}/{p}" for p in parts])


def append_new(df: DataFrame, root: str, key: list[str]) -> str:
    """Append the rows whose ``key`` is not in the table yet, so that a repeated run adds nothing."""
    there = read_appended(df.sparkSession, root, df.schema).select(*key).distinct()
    return append(df.join(there, key, "left_anti").select(*df.columns), root)


def batch_tag(batch_id: int) -> str:
    return f"{int(batch_id):012d}"


def append_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Append the output of one stream batch, tagged with its batch id.

    A batch replayed after a restart writes a second part with the same tag;
    :func:`read_batches` keeps only the first committed part per tag, so the
    replay changes nothing.  With ``partition_by`` the part is split into
    folders by those columns, so readers filtering on them skip the rest.
    """
    if partition_by:
        # Few, large files keep later reads of the log cheap; Spark gives a
        # folder as many tasks as its rows need.
        df = df.hint("rebalance", *partition_by)
    return append(df, root, tag=batch_tag(batch_id), partition_by=partition_by)


def first_parts(spark: SparkSession, root: str) -> list[str]:
    """The first committed part of every batch tag at ``root``, in tag order."""
    first: dict[str, str] = {}
    for name in committed_parts(spark, root, "a-"):
        first.setdefault(_tag(name), name)
    return [first[t] for t in sorted(first)]


def _tag(name: str) -> str:
    return name.split("-")[1]


def live_parts(spark: SparkSession, root: str) -> tuple[str | None, list[str]]:
    """The newest compacted base (or None) and the batch parts written after it."""
    bases = committed_parts(spark, root, "c-")
    base = bases[-1] if bases else None
    parts = first_parts(spark, root)
    if base is not None:
        parts = [p for p in parts if _tag(p) > _tag(base)]
    return base, parts


def read_batches(spark: SparkSession, root: str, schema, partition: str | None = None,
                 values: list | None = None) -> DataFrame:
    """Contents of a batch-tagged log: its newest base plus the first part of every later tag.

    For logs written with ``partition_by=[partition]``, only the folders of
    ``values`` are read (all of them when ``values`` is None); the partition
    column itself is not returned.
    """
    base, parts = live_parts(spark, root)
    keep = set(parts) | ({base} if base else set())
    root = root.rstrip("/")
    if partition is None:
        paths = [f"{root}/{p}" for p in sorted(keep)]
    else:
        if values is not None and not values:
            return spark.createDataFrame([], schema)
        wanted = "*" if values is None else "{" + ",".join(str(v) for v in values) + "}"
        fs, pattern = _fs_and_path(spark, f"{root}/{{a,c}}-*/{partition}={wanted}")
        paths = [st.getPath().toString() for st in (fs.globStatus(pattern) or [])
                 if st.getPath().getParent().getName() in keep]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def next_batch(spark: SparkSession, root: str) -> int:
    """The first batch id after all that a log holds."""
    return max((int(_tag(name)) for prefix in ("a-", "c-") for name in committed_parts(spark, root, prefix)), default=-1) + 1


def compact_batches(spark: SparkSession, root: str, schema, partition: str | None = None,
                    bucket=None, reduce=None) -> str | None:
    """Write the whole current contents of a batch-tagged log as one base.

    The base is named after the newest tag it contains, so parts of later
    batches, and only those, are read on top of it; a replayed older batch is
    ignored.  Nothing is deleted: older parts stay but are no longer read.
    For a partitioned log, ``bucket`` recomputes the partition column;
    ``reduce`` may drop rows that no later batch can need (for example
    superseded versions).
    """
    base, parts = live_parts(spark, root)
    if not parts:
        return None
    contents = read_batches(spark, root, schema, partition)
    if reduce is not None:
        contents = reduce(contents)
    target = f"{root.rstrip('/')}/c-{_tag(parts[-1])}-{uuid.uuid4().hex[:12]}"
    if partition is None:
        contents.write.mode("errorifexists").parquet(target)
    else:
        (contents.withColumn(partition, bucket).hint("rebalance", partition)
         .write.mode("errorifexists").partitionBy(partition).parquet(target))
    return target


def _bucket_paths(spark: SparkSession, root: str, partition: str, values: list | None) -> list[str]:
    """For each bucket folder, the path inside the newest committed part that holds it."""
    if values is not None and not values:
        return []
    committed = set(committed_parts(spark, root, "a-"))
    wanted = "*" if values is None else "{" + ",".join(str(v) for v in values) + "}"
    fs, pattern = _fs_and_path(spark, f"{root.rstrip('/')}/a-*/{partition}={wanted}")
    newest: dict[str, tuple[str, str]] = {}
    for status in fs.globStatus(pattern) or []:
        path = status.getPath()
        part, bucket = path.getParent().getName(), path.getName()
        if part in committed and (bucket not in newest or part > newest[bucket][0]):
            newest[bucket] = (part, path.toString())
    return [p for _, p in newest.values()]


LIVE = "live_row"


def replace_buckets(df: DataFrame, root: str, partition: str, buckets: list) -> str:
    """Store new contents for ``buckets`` (copy-on-write per bucket).

    Every listed bucket gets a marker row, so a bucket whose new contents are
    empty still replaces its old contents.  Other buckets keep what they had;
    see :func:`read_buckets`.
    """
    spark = df.sparkSession
    marked = df.withColumn(LIVE, F.lit(True))
    markers = spark.createDataFrame([(int(b),) for b in buckets], f"{partition} int")
    for field in marked.schema.fields:
        if field.name not in (partition,):
            markers = markers.withColumn(field.name, F.lit(None).cast(field.dataType))
    markers = markers.withColumn(LIVE, F.lit(False)).select(*marked.columns)
    return append(marked.unionByName(markers).hint("rebalance", partition), root, partition_by=[partition])


def read_buckets(spark: SparkSession, root: str, schema: str, partition: str,
                 values: list | None = None) -> DataFrame:
    """Current contents of a bucketed table: per bucket, its newest committed part.

    Only the buckets in ``values`` are read (all when None); the partition
    column and markers are not returned.
    """
    paths = _bucket_paths(spark, root, partition, values)
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, {LIVE} boolean").parquet(*paths)
    return rows.where(F.col(LIVE)).drop(LIVE)
