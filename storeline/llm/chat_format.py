"""Chat formatting with a loss mask over the assistant's tokens.

A conversation is rendered whole and encoded once, with the text offsets of
every token.  Turns and tokens are both in text order, so the tokens of an
assistant turn are found by binary search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, pre_tokenizers, processors

from storeline.llm.token_encoder import tokenizer_json

# An assistant turn is its text and </s>; any other turn is
# [INST] role [ROLE] text [/INST], without the spaces.
CONTROLS = ("<s>", "</s>", "[INST]", "[ROLE]", "[/INST]")
ASSISTANT = "assistant"
CONVERSATIONS_AT_ONCE = 256

# A control string inside a role or text gets a backslash after its first
# character, one more than it may have already; reading takes it away.
_CONTROL_IN_TEXT = re.compile(r"(<|\[)(\\*)(/?s>|/?INST\]|ROLE\])")
_ESCAPED = re.compile(r"(<|\[)\\(\\*)(/?s>|/?INST\]|ROLE\])")
_TURN = re.compile(r"\[INST\](.*?)\[ROLE\](.*?)\[/INST\]|(.*?)</s>", re.DOTALL)

FORMATTED = "text string, ids array<int>, loss array<struct<first: int, end: int>>"


def escape(text: str) -> str:
    return _CONTROL_IN_TEXT.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and where in it the assistant's texts lie."""
    parts, spans, size = ["<s>"], [], len("<s>")
    for role, text in turns:
        text = escape(text)
        if role == ASSISTANT:
            spans.append((size, size + len(text)))
            part = f"{text}</s>"
        else:
            part = f"[INST]{escape(role)}[ROLE]{text}[/INST]"
        parts.append(part)
        size += len(part)
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(ASSISTANT, unescape(m[3])) if m[3] is not None else (unescape(m[1]), unescape(m[2]))
            for m in _TURN.finditer(text, len("<s>"))]


@lru_cache(maxsize=1)
def chat_tokenizer(content: str) -> Tokenizer:
    """The tokenizer with the control strings as tokens of their own, after its vocabulary."""
    tokenizer = Tokenizer.from_str(content)
    # Offsets that take in the space before a word, so that tokens cover the text.
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(x, normalized=False, special=True) for x in CONTROLS])
    return tokenizer


def loss_tokens(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """First and end token of each text span that is not empty."""
    starts = np.array([start for start, _ in offsets])
    found = np.searchsorted(starts, np.array(spans, int).reshape(-1, 2))
    return found[found[:, 0] < found[:, 1]]


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CONVERSATIONS_AT_ONCE):
            yield batch.slice(start, CONVERSATIONS_AT_ONCE)


def _format(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    chat = chat_tokenizer(tokenizer)
    for batch in _small(batches):
        rendered = [render([(x["role"], x["text"]) for x in turns]) for turns in batch.column("turns").to_pylist()]
        encoded = [chat.encode(text, add_special_tokens=False) for text, _ in rendered]
        loss = [[{"first": a, "end": b} for a, b in loss_tokens(e.offsets, spans).tolist()]
                for e, (_, spans) in zip(encoded, rendered)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array([text for text, _ in rendered]),
             pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
             pa.array(loss, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))],
            names=["conv_id", "text", "ids", "loss"])


def format_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per conversation: ``text``, its token ``ids``, and ``loss``, the runs of ids to learn from.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Null roles and
    texts count as empty.  Rows follow each other by turn (null first), then
    role and text; repeated rows stay.  Rows with a null id are one conversation.
    """
    rows = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(rows)).alias("turns"))
    return (conversations.withColumn("conv_id", F.col("conv_id").cast("long"))
            .mapInArrow(partial(_format, tokenizer=tokenizer_json(tokenizer)), f"conv_id long, {FORMATTED}"))


def _read(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    chat = chat_tokenizer(tokenizer)
    for batch in _small(batches):
        turns = [[{"role": role, "text": text} for role, text in parse(x)] for x in batch.column("text").to_pylist()]
        learned = [[unescape(chat.decode(ids[run["first"]:run["end"]], skip_special_tokens=False)) for run in loss]
                   for ids, loss in zip(batch.column("ids").to_pylist(), batch.column("loss").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
             pa.array(learned, pa.list_(pa.string())), batch.column("text")],
            names=["conv_id", "turns", "learned", "text"])


def read_conversations(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """What :func:`format_conversations` wrote: the ``turns`` from its text, the ``learned`` texts from its ids."""
    return formatted.mapInArrow(
        partial(_read, tokenizer=tokenizer_json(tokenizer)),
        "conv_id long, turns array<struct<role: string, text: string>>, learned array<string>, text string")


def conversation_digest(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Format conversations, read them back, and describe their turns and what a model would learn."""
    read = read_conversations(format_conversations(turns, tokenizer), tokenizer)
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"))
