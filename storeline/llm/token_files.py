"""Token ids of a corpus in binary files that can be read in part.

A file holds the ids of consecutive documents as little-endian unsigned 32-bit
integers, cut into independent Zstandard frames.  It ends with two skippable
frames: an index of the documents, and the seek table of the Zstandard seekable
format (sizes and a checksum for each frame).  A reader decompresses only the
frames that hold the documents it wants; other Zstandard tools read the whole
file as one stream of ids.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.common import documents, stored
from storeline.llm.token_encoder import encoder, tokenizer_json
from storeline.session import run_dir

# Bytes of ids in a frame; the least that a reader decompresses.
FRAME_BYTES = 1 << 20
END_OF_DOCUMENT = 2

# Numbers of the Zstandard seekable format: skippable frames that hold the
# document index and the seek table, and the mark at the end of a file.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "<u1"), ("n_ids", "<u8")])


class TokenFileWriter:
    def __init__(self, sink, frame_bytes: int = FRAME_BYTES):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.waiting, self.waiting_bytes = [], 0
        self.frames, self.index = [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.index.append((doc_id or 0, doc_id is not None, len(ids) // 4))
        self.waiting.append(ids)
        self.waiting_bytes += len(ids)
        if self.waiting_bytes >= self.frame_bytes:
            data = b"".join(self.waiting)
            whole = len(data) - len(data) % self.frame_bytes
            for start in range(0, whole, self.frame_bytes):
                self._frame(data[start:start + self.frame_bytes])
            self.waiting, self.waiting_bytes = [data[whole:]], len(data) - whole

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.sink.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        if self.waiting_bytes:
            self._frame(b"".join(self.waiting))
        index = self.compressor.compress(np.array(self.index, _INDEX_ENTRY).tobytes())
        self.sink.write(struct.pack("<II", INDEX_MAGIC, len(index) + 4) + index + struct.pack("<I", len(index)))
        table = np.array(self.frames, _SEEK_ENTRY).tobytes()
        self.sink.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + _FOOTER.size) + table
                        + _FOOTER.pack(len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC))


class TokenFileReader:
    """Reads documents of one file; ``source`` is open for random access."""

    def __init__(self, source):
        self.source, size = source, source.size()
        n_frames, flags, magic = _FOOTER.unpack(self._at(size - _FOOTER.size, _FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file")
        table_at = size - _FOOTER.size - n_frames * _SEEK_ENTRY.itemsize
        self.frames = np.frombuffer(self._at(table_at, n_frames * _SEEK_ENTRY.itemsize), _SEEK_ENTRY)
        index_end = table_at - 8 - 4
        index_bytes, = struct.unpack("<I", self._at(index_end, 4))
        index = self._at(index_end - index_bytes, index_bytes)
        self.unpack = zstandard.ZstdDecompressor()
        self.index = np.frombuffer(self.unpack.decompress(index), _INDEX_ENTRY)
        self.frame_at = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        self.data_at = np.concatenate([[0], np.cumsum(self.frames["size"], dtype=np.int64)])
        self.doc_at = np.concatenate([[0], np.cumsum(self.index["n_ids"], dtype=np.int64)])
        self.last = (-1, b"")

    def _at(self, start: int, size: int) -> bytes:
        self.source.seek(int(start))
        return self.source.read(int(size))

    def _frame(self, k: int) -> bytes:
        if self.last[0] != k:
            data = self.unpack.decompress(self._at(self.frame_at[k], self.frames["packed"][k]))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.frames["checksum"][k]:
                raise ValueError(f"frame {k} is damaged")
            self.last = (k, data)
        return self.last[1]

    def ids(self, position: int) -> bytes:
        """Ids of the document at ``position`` in the file."""
        start, end = 4 * int(self.doc_at[position]), 4 * int(self.doc_at[position + 1])
        first = int(np.searchsorted(self.data_at, start, "right")) - 1
        parts = []
        for k in range(first, len(self.frames)):
            if self.data_at[k] >= end:
                break
            parts.append(self._frame(k)[max(start - int(self.data_at[k]), 0):end - int(self.data_at[k])])
        return b"".join(parts)


def _open(uri: str, mode: str):
    fs, path = FileSystem.from_uri(uri)
    if mode == "read":
        return fs.open_input_file(path)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    return fs.open_output_stream(path, compression=None)


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write a partition to a file of its own.  A repeated task writes another file; only one of them is listed."""
    texts, writer, uri = encoder(tokenizer), None, f"{folder}/{uuid.uuid4().hex}.ids.zst"
    end = struct.pack("<I", end_id)
    for batch in batches:
        if batch.num_rows and writer is None:
            writer = TokenFileWriter(_open(uri, "write"))
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts.encode(batch.column("text"))):
            writer.add(doc_id, ids + end)
    if writer:
        writer.close()
        writer.sink.close()
        n_ids = sum(x[2] for x in writer.index)
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "file": uri,
                                           "n_docs": len(writer.index), "n_ids": n_ids}])


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None,
                 end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode every whole text and write the ids, in ascending id order, to files in ``folder``.

    Null texts count as empty, rows with a null id come last, and each row ends
    with ``end_id``.  Returns the list of files in order: ``part``, ``file``,
    ``n_docs``, ``n_ids`` and ``start``, the ids in all files before it.
    ``folder`` is a URI that the workers can write to, ``tokenizer`` a file path.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    files = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
                   .mapInArrow(partial(_write, folder=folder, tokenizer=tokenizer_json(tokenizer), end_id=end_id),
                               "part long, file string, n_docs long, n_ids long"), "token_files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def rows(columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        for uri, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
            with _open(uri, "read") as source:
                reader, columns, size = TokenFileReader(source), ([], [], []), 0
                for k, (doc_id, has_id, _) in enumerate(reader.index.tolist()):
                    ids = reader.ids(k)
                    for column, value in zip(columns, (doc_id if has_id else None, start + int(reader.doc_at[k]), ids)):
                        column.append(value)
                    size += len(ids)
                    if size > 8 * FRAME_BYTES:
                        yield rows(columns)
                        columns, size = ([], [], []), 0
                yield rows(columns)


def read_tokens(files: DataFrame) -> DataFrame:
    """The documents in ``files`` (see :func:`write_tokens`): ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are the
    document's little-endian unsigned 32-bit ids, with the end id.
    """
    n = max(files.count(), 1)
    return (files.select("part", "file", "start").repartitionByRange(n, "part")
            .mapInArrow(_read, "doc_id long, start long, ids binary"))


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in the written corpus, with their number and checksum."""
    return token_digest(documents(spark, data_dir))


def token_digest(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to token files and describe each document as read back from them."""
    written = write_tokens(docs, run_dir(docs.sparkSession, "tokens"))
    return read_tokens(written).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
