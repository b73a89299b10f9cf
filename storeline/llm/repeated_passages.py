"""Removing passages that occur earlier in the corpus, found with suffix arrays.

A suffix array of the whole corpus would fit no machine and no shuffle.  But
equal strings of ``LENGTH`` bytes have the same least hash among their short
substrings (their anchor).  So each string belongs to one anchor, only anchors
that occur twice matter, and the strings of an anchor can be sorted apart from
all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeline.llm.common import columns_of, documents
from storeline.llm.suffix_array import END, same_prefix, suffix_array
from storeline.llm.words import hash_windows, text_bytes

# A repeated string has at least this many bytes.
LENGTH = 100
# Longer anchors repeat less often by chance, shorter ones are fewer.
ANCHOR = 40
# Bytes of text whose anchors are found at once (a power of two), and that one suffix array covers.
HASHED = 1 << 17
PIECE = 1 << 20
STRINGS_AT_ONCE = 50_000
# Bits of a run's start that travel beside 40 bits of its anchor; a chance match costs a little work and changes no result.
START_BITS = 24
START = (1 << START_BITS) - 1

# Columns beside those of the documents.
_ID, _TEXT, _VERSION = "passage_doc_id", "passage_text", "passage_text_version"
_KEY = ["passage_id_or_0", "passage_without_id"]
SPANS = "array<struct<start: long, end: long>>"


def anchored(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that share an anchor, in texts that begin and end at ``offsets`` of ``data``.

    Number of the text, first start in ``data``, number of starts, and hash of the anchor.
    The runs of a text do not depend on the texts around it.
    """
    found = [(np.zeros(0, np.int64),) * 5]
    number = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    low = int(offsets[0])
    for first in range(low, int(offsets[-1]) - LENGTH + 1, HASHED):
        piece = data[first:min(first + HASHED + LENGTH - 1, int(offsets[-1]))]
        hashes = hash_windows(piece, ANCHOR)
        # Low bits tell the place, so that the least value also says where it is.
        bits = np.uint64(2 * HASHED - 1)
        least, width = (hashes & ~bits) | np.arange(len(hashes), dtype=np.uint64), LENGTH - ANCHOR + 1
        have = 1
        while 2 * have <= width:
            least, have = np.minimum(least[:-have], least[have:]), 2 * have
        rest = width - have
        place = np.minimum(least[:len(least) - rest], least[rest:]) & bits
        text = number[first - low:first - low + len(place)]
        # Strings do not reach into the next text.
        inside = np.flatnonzero(offsets[text + 1] - np.arange(first, first + len(place)) >= LENGTH)
        text, place = text[inside], place[inside].astype(np.int64)
        begins = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]))[:len(text)])
        found.append((text[begins], inside[begins] + first, np.diff(np.append(begins, len(text))),
                      hashes[place[begins]].view(np.int64), place[begins] + first))
    text, starts, counts, anchors, place = map(np.concatenate, zip(*found))
    # A run that goes on in the next piece was found in two parts.
    begins = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]))[:len(text)])
    return text[begins], starts[begins], np.add.reduceat(counts, begins) if len(begins) else counts, anchors[begins]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        text, starts, _, anchors = anchored(data, offsets)
        yield pa.RecordBatch.from_arrays([pa.array(anchors), batch.column("doc_id").take(pa.array(text)),
                                          pa.array(starts - offsets[text])], names=["anchor", "doc_id", "start"])


def _occurring_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``key`` (anchor, then start) those with a neighbour of the same anchor.

    An anchor at the partition's edge may go on in the next one and stays in
    any case; a spare anchor costs a little work and changes no result.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        key = rows["key"].to_numpy()
        anchor = key >> START_BITS
        rows = rows.append_column("start", pa.array((key & START).astype(np.int32)))
        same = np.concatenate([[last is None], anchor[1:] == anchor[:-1]])
        # The last row waits for its successor.
        keep = (same | np.append(same[1:], False))[:-1]
        if last is not None and repeated_before == anchor[0]:
            keep[:1] = True
        repeated_before = anchor[-1] if same[-1] else None
        last_row = rows.slice(len(rows) - 1)
        last = last_row.select(["key", "doc_id"]).to_batches()[0]
        yield from rows.slice(0, len(rows) - 1).filter(pa.array(keep)).select(["doc_id", "start"]).to_batches()
    if last is not None:
        yield from last_row.select(["doc_id", "start"]).to_batches()


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted run of strings, with its place."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        wanted = batch.column("starts")
        wanted = (wanted.value_parent_indices().to_numpy().astype(np.int64) << START_BITS) | (wanted.flatten().to_numpy() & START)
        text, starts, counts, anchors = anchored(data, offsets)
        chosen = np.flatnonzero(np.isin((text << START_BITS) | ((starts - offsets[text]) & START), wanted))
        for part in np.array_split(chosen, len(chosen) // STRINGS_AT_ONCE + 1):
            strings = [data[start:end].tobytes() for start, end in
                       zip(starts[part].tolist(), (starts + counts + LENGTH - 1)[part].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(text[part])), pa.array(anchors[part]),
                 pa.array((starts - offsets[text])[part]), pa.array(strings, pa.binary())], names=["row", "anchor", "start", "string"])


def _covered(strings: list[bytes], places: list[tuple]) -> Iterator[tuple[int, int, int]]:
    """String number, first and end byte in its document, of what also starts earlier.

    ``places`` are (document order, start) of the strings.
    """
    text = np.frombuffer(bytes([END]).join(strings) + bytes([END]), np.uint8)
    lengths = np.array([len(x) for x in strings])
    begins = np.cumsum(lengths + 1) - lengths - 1
    order = suffix_array(text, LENGTH)
    same = same_prefix(order, text, LENGTH)
    number = np.repeat(np.arange(len(strings)), lengths + 1)[order]
    document, start = (np.array(x, np.int64) for x in zip(*places))
    start = start[number] + order - begins[number]
    place = (document[number] << 40) + start
    groups = np.flatnonzero(np.append(True, ~same))
    first = np.repeat(np.minimum.reduceat(place, groups), np.diff(np.append(groups, len(order))))
    # A string that reaches beyond its end is none of this length.
    repeated = np.flatnonzero((place > first) & (order - begins[number] <= lengths[number] - LENGTH))
    by_place = repeated[np.lexsort([start[repeated], number[repeated]])]
    number, start = number[by_place], start[by_place]
    new = np.append(True, (number[1:] != number[:-1]) | (start[1:] != start[:-1] + 1))[:len(start)]
    ends = np.append(np.flatnonzero(new)[1:], len(start)) - 1 if len(start) else np.zeros(0, int)
    yield from zip(number[new].tolist(), start[new].tolist(), (start[ends] + LENGTH).tolist())


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that start earlier, from strings sorted by anchor, string and place.

    Of equal strings the first stands for all; the others are repeats as a
    whole.  Different strings wait until their anchors fill a suffix array.
    """
    anchor = string = place = None
    strings, owners, size = [], [], 0
    spans = []

    def compare() -> None:
        ranks = {x: k for k, x in enumerate(sorted({x[:2] for x in owners}, key=lambda x: (x[0] is None, x)))}
        for number, start, end in _covered(strings, [(ranks[x[:2]], x[2]) for x in owners]):
            spans.append((*owners[number][:2], start, end))

    def found() -> pa.RecordBatch:
        columns = list(zip(*spans)) or [[]] * 4
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)],
                                          names=["doc_id", "version", "start", "end"])

    for batch in batches:
        for doc_id, version, here, start, text in zip(*[batch.column(x).to_pylist() for x in
                                                          ("doc_id", "version", "anchor", "start", "string")]):
            if here == anchor and text == string:
                # A row repeated with id and text is the same document.
                if (doc_id, version, start) != place:
                    spans.append((doc_id, version, start, start + len(text)))
                continue
            if here != anchor and size > PIECE:
                compare()
                strings, owners, size = [], [], 0
            anchor, string, place = here, text, (doc_id, version, start)
            strings.append(text)
            owners.append((doc_id, version, start))
            size += len(text) + 1
        if spans:
            yield found()
            spans.clear()
    if strings:
        compare()
        yield found()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        kept, removed = [], []
        for k, spans in enumerate(batch.column("spans").to_pylist()):
            text, merged = data[offsets[k]:offsets[k + 1]].tobytes(), []
            for span in sorted(spans or [], key=lambda x: x["start"]):
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(dict(span))
            edges = [0, *(x for span in merged for x in (span["start"], span["end"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(merged)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, kind)],
                                         names=["row", "kept", "removed"])


def _key(doc_id: str) -> list[Column]:
    """The id as a key without nulls; one shuffle by it serves groups and joins alike."""
    return [F.coalesce(doc_id, F.lit(0).cast("long")).alias(_KEY[0]), F.col(doc_id).isNull().alias(_KEY[1])]


def without_repeats(docs: DataFrame, whole_rows: bool = True) -> DataFrame:
    """Every document (as ``row``) with the bytes ``kept`` of its text and the spans ``removed``.

    Removed is each byte covered by a string of ``LENGTH`` bytes that also
    starts earlier: in a document with a smaller id (null last), or earlier in
    the same one.  Strings are judged on the texts as given.  Of documents that
    share an id the order is that of their texts' hashes; rows repeated with id
    and text are one document.  Null texts are empty.

    Without ``whole_rows``, ``row`` has the id alone and Spark shuffles the texts once, not twice.
    """
    order = [F.col("doc_id").asc_nulls_last(), "version", "start"]
    # Packed away, the documents' own columns clash with no other.
    packed = [F.struct(*columns_of(docs)).alias("row")] if whole_rows else []
    texts = docs.select(*packed, F.col("doc_id").cast("long").alias(_ID), F.coalesce("text", F.lit("")).alias(_TEXT))
    # An anchor is the least hash of many, so its highest bits tell little and are left out.
    anchor = F.shiftleft("anchor", 8).bitwiseAND(F.lit(~START))
    twice = (texts.select(F.col(_ID).alias("doc_id"), F.col(_TEXT).alias("text"))
             .mapInArrow(_anchors, "anchor long, doc_id long, start long")
             .select(anchor.bitwiseOR(F.col("start").bitwiseAND(F.lit(START))).alias("key"), "doc_id")
             .repartitionByRange("key", "doc_id").sortWithinPartitions("key").mapInArrow(_occurring_twice, "doc_id long, start int"))
    # Texts that share an id are told apart by small numbers, which take less room in a shuffle than hashes.
    same_id = Window.partitionBy(*_KEY).orderBy(F.xxhash64(_TEXT))
    texts = texts.select("*", *_key(_ID)).withColumn(_VERSION, F.dense_rank().over(same_id))
    wanted = twice.groupBy(*_key("doc_id")).agg(F.collect_set("start").alias("starts"))
    strings = (texts.select(*_KEY, _ID, _TEXT, _VERSION).join(wanted, _KEY)
               .select(F.struct(F.col(_ID).alias("doc_id"), F.col(_VERSION).alias("version")).alias("row"),
                       F.col(_TEXT).alias("text"), "starts")
               .mapInArrow(_strings, "row struct<doc_id: long, version: int>, anchor long, start long, string binary")
               .select("row.*", "anchor", "start", "string"))
    repeats = (strings.repartition("anchor").sortWithinPartitions("anchor", "string", *order)
               .mapInArrow(_repeats, "doc_id long, version int, start long, end long"))
    spans = repeats.groupBy(*_key("doc_id")).agg(F.collect_set(F.struct("version", "start", "end")).alias("spans"))
    own = F.filter("spans", lambda span: span["version"] == F.col(_VERSION))
    row = F.col("row") if whole_rows else F.struct(F.col(_ID).alias("doc_id"))
    found = texts.join(spans, _KEY, "left").select(row.alias("row"), F.col(_TEXT).alias("text"), own.alias("spans"))
    return found.mapInArrow(_cut, StructType([found.schema["row"], *StructType.fromDDL(f"kept binary, removed {SPANS}")]))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    cut = without_repeats(documents(spark, data_dir), whole_rows=False)
    length = F.octet_length("kept").cast("long")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return cut.select("row.doc_id", (length + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
