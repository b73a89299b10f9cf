"""Repair of broken conversations with the fewest, cheapest edits.

A sound conversation may open with a system turn and then alternates between
user and assistant, whose turn is the last.  Every row is kept, given the other
role or deleted, and empty turns are inserted, so that the whole is sound and the
edits cost least: a Viterbi search over four states (nothing yet, and the role
of the last turn kept).

Conversations are searched in blocks of rows, all at once.  A block does not know
yet what the rest of its conversation costs from each state, so it begins with a
guess.  It runs again when the block after it comes to costs that differ from the
guess by more than a constant; soon none does.  Then all costs to the end are
known, and one walk forwards picks the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.common import stored
from storeline.operators.ordering import numbered

BLOCK_ROWS = 1 << 14

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

# The state is the initial of the last turn kept ("-": none yet).  What may
# follow it, and what is put there if no row fits.
STATES = "-sua"
ALLOWED = {"-": "su", "s": "u", "u": "a", "a": "u"}
WANTED = {"-": "u", "s": "u", "u": "a", "a": "u"}
# Costs after the last row: a user turn lacks its answer, a system turn both.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
GUESS = (0, 0, 0, 0)

# A row is written as the initial of its role ("x" for any other), in upper case
# if its text is truncated.


@lru_cache(maxsize=None)
def choices(row: str, state: str, after: tuple[int, ...]) -> list[tuple[int, str, str]]:
    """Cost to the end, edit and next state of each way to treat ``row``, without insertions before it."""
    extra, initial = (TRUNCATED_COST if row.isupper() else 0), row.lower()
    ways = [(DELETE_COST, DELETE, state), (REROLE_COST + extra, REROLE, WANTED[state])]
    if initial in ALLOWED[state]:
        ways.append((extra, KEEP, initial))
    return [(cost + after[STATES.index(end)], edit, end) for cost, edit, end in ways]


@lru_cache(maxsize=None)
def costs_before(row: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost to the end from each state before ``row``, given those after it, less the smallest."""
    costs = {state: min(choices(row, state, after))[0] for state in STATES}
    for _ in STATES:
        costs = {state: min(cost, INSERT_COST + costs[WANTED[state]]) for state, cost in costs.items()}
    return tuple(cost - min(costs.values()) for cost in costs.values())


@lru_cache(maxsize=None)
def edits_of(row: str, state: str, after: tuple[int, ...]) -> tuple[str, str]:
    """The cheapest edits at ``row`` (insertions before it, then its own), first in ASCII order, and the next state."""
    edits, spent, options = "", 0, []
    for _ in STATES:
        options += [(spent + cost, edits + edit, end) for cost, edit, end in choices(row, state, after)]
        edits, spent, state = edits + INSERT, spent + INSERT_COST, WANTED[state]
    _, edits, end = min(options)
    return edits, end


def block_costs(rows: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs to the end after each row and, last in the list, before the first row."""
    costs = [tuple(after)]
    for row in reversed(rows):
        costs.append(costs_before(row, costs[-1]))
    return costs


def block_edits(rows: str, state: str, after: tuple[int, ...]) -> tuple[list[str], list[str]]:
    """The edits of each row of a block that is entered in ``state``, and the states before each row and at the end."""
    costs, edits, states = block_costs(rows, after), [], [state]
    for k, row in enumerate(rows):
        edit, state = edits_of(row, state, costs[len(rows) - 1 - k])
        edits.append(edit)
        states.append(state)
    return edits, states


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each block's ``after``: the costs ``before`` it, and its last state for each first one."""
    for batch in batches:
        rows, after = batch.column("rows").to_pylist(), [tuple(x) for x in batch.column("after").to_pylist()]
        before = [block_costs(r, a)[-1] for r, a in zip(rows, after)]
        ends = ["".join(block_edits(r, state, a)[1][-1] for state in STATES) for r, a in zip(rows, after)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before, pa.list_(pa.int32())), pa.array(ends, pa.string())],
                                         names=[*batch.schema.names, "before", "ends"])


def _turns(edits: str, state: str, closes: str) -> list[dict]:
    """The turns that stand at a row's place after its edits, and after ``closes``; ``role`` is null for its own one."""
    turns = []
    for edit in edits + closes:
        if edit != DELETE:
            turns.append({"role": None if edit == KEEP else ROLES[WANTED[state]], "own": edit != INSERT})
            state = WANTED[state]
    return turns


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each row, the turns that they leave there, and the insertions that close the conversation."""
    for batch in batches:
        found = []
        for block in batch.to_pylist():
            edits, states = block_edits(block["rows"], block["state"], tuple(block["after"]))
            closes = [""] * len(edits)
            if block["next"] is None:
                closes[-1] = INSERT * (AT_END[STATES.index(states[-1])] // INSERT_COST)
            found += [{"number": n, "edits": e, "closes": c, "put": _turns(e, state, c)}
                      for n, e, c, state in zip(block["numbers"], edits, closes, states)]
        yield from pa.Table.from_pylist(found, _EDITED).to_batches()


_PUT = pa.list_(pa.struct([("role", pa.string()), ("own", pa.bool_())]))
_EDITED = pa.schema([("number", pa.int64()), ("edits", pa.string()), ("closes", pa.string()), ("put", _PUT)])
_EDITED_DDL = "number bigint, edits string, closes string, put array<struct<role: string, own: boolean>>"


def _run(blocks: DataFrame, name: str) -> DataFrame:
    schema = "first bigint, next bigint, rows string, after array<int>, before array<int>, ends string"
    return stored(blocks.select("first", "next", "rows", "after").mapInArrow(_search, schema), name)


def searched(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the costs ``after`` each, true but for a constant.

    A block is known by its ``first`` row; ``next`` is that of the block after it
    in its conversation, ``rows`` has a letter for each row.
    """
    guess = F.when(F.col("next").isNull(), F.lit(list(AT_END))).otherwise(F.lit(list(GUESS)))
    current = _run(blocks.withColumn("after", guess), "conversation_costs")
    while True:
        following = current.select(F.col("first").alias("next"), F.col("before").alias("found"))
        met = current.join(following, "next", "left")
        wrong = F.coalesce(F.col("found") != F.col("after"), F.lit(False))
        if met.where(wrong).isEmpty():
            return current
        rerun = _run(met.where(wrong).withColumn("after", F.col("found")), "conversation_reruns")
        current = stored(met.where(~wrong).select(*current.columns).unionByName(rerun), "conversation_costs")


def entered(blocks: DataFrame) -> DataFrame:
    """Searched blocks with the ``state`` in which the best edits enter each.

    At first every block is taken to be entered after an assistant's turn; where
    the block before it ends otherwise, it is put right, until all agree.
    """
    current = blocks.withColumn("state", F.lit("a"))
    while True:
        left = current.where(F.col("next").isNotNull()).select(
            F.col("next").alias("first"), F.substring("ends", F.instr(F.lit(STATES), F.col("state")), F.lit(1)).alias("left"))
        met = current.join(left, "first", "left").withColumn("left", F.coalesce("left", F.lit("-")))
        current = stored(met.select(*blocks.columns, F.col("left").alias("state"), (F.col("left") != F.col("state")).alias("wrong")),
                         "conversation_states")
        if current.where("wrong").isEmpty():
            return current


def checked(turns: DataFrame) -> DataFrame:
    """``turns`` in order (``number``), each with its first ``fault``: blank, duplicate or truncated.

    Rows are ordered by conversation, turn (null first), role and text.  A
    duplicate has the role and the text of an earlier row of its conversation.
    """
    text = F.coalesce(F.col("text"), F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("long").alias("id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    rows = numbered(rows, [F.col("id"), F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 64)],
                    within=[F.col("text")])
    # A text that recurs a million times is one row for each task here, and one number in the join.
    same = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    first = rows.groupBy("id", same.alias("same")).agg(F.min("number").alias("number")).select("number", F.lit(True).alias("first"))
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return stored(rows.join(first, "number", "left").withColumn("fault", fault).drop("first"), "conversation_faults")


def edited(turns: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """:func:`checked` rows with the cheapest edits.

    ``edits`` has a letter for each insertion before the row, then one for the row
    itself; ``closes`` those after the last row that was not lost; ``put`` the
    turns that stand in the row's place afterwards.
    """
    rows = checked(turns)
    lost = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    # Rows that have to go leave every state as it is, so the search need not see them.
    taken = F.array_sort(F.collect_list(F.struct("number", letter.alias("letter"))))
    blocks = stored(rows.where(~lost).groupBy("id", F.floor(F.col("number") / block_rows).alias("block"))
                    .agg(taken.alias("taken"))
                    .select("id", "block", F.array_join("taken.letter", "").alias("rows"), F.col("taken.number").alias("numbers")),
                    "conversation_blocks")
    # A block begins with a number that no other has, so joins need not compare conversations.
    following = blocks.select(F.col("numbers")[0].alias("first"), F.lead(F.col("numbers")[0]).over(
        Window.partitionBy("id").orderBy("block")).alias("next"))
    blocks = blocks.withColumn("first", F.col("numbers")[0]).join(following, "first")
    searches = entered(searched(blocks.select("first", "next", "rows"))).select("first", "state", "after")
    edits = (blocks.join(searches, "first").select("numbers", "rows", "next", "state", "after")
             .mapInArrow(_edit, _EDITED_DDL))
    return rows.join(edits, "number", "left").withColumn("edits", F.coalesce("edits", F.lit(DELETE)))


def repaired(edits: DataFrame) -> DataFrame:
    """The sound conversations: ``conv_id``, ``number`` and ``part`` (their order), ``role`` and ``text``."""
    return (edits.select("id", "number", "role", "text", F.posexplode("put").alias("part", "turn"))
            .select(F.col("id").alias("conv_id"), "number", "part", F.coalesce("turn.role", "role").alias("role"),
                    F.when(F.col("turn.own"), F.col("text")).otherwise("").alias("text")))


class _Summary:
    """What is told of one conversation, from its rows in order."""

    def __init__(self, conv_id: int | None):
        self.id, self.turns, self.roles, self.audit, self.closes = conv_id, [], None, [], ""
        self.gaps = self.cost = self.illegal = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = None
        self.digest, self.said = hashlib.sha256(), False

    def add(self, row: dict) -> None:
        if row["turn"] is not None and row["turn"] != self.last:
            self.gaps += 0 if self.last is None else row["turn"] - self.last - 1
            self.last = row["turn"]
        if row["fault"]:
            self.faults[row["fault"]] += 1
        if self.roles is not None:
            self.illegal += self.roles + row["role"][:1] not in ("su", "ua", "au")
        self.roles = row["role"][:1]
        self.audit.append(row["edits"])
        self.closes += row["closes"] or ""
        if row["fault"] == "truncated" and not row["edits"].endswith(DELETE):
            self.cost += TRUNCATED_COST
        for turn in row["put"] or []:
            said = f"{turn['role'] or row['role']}:{row['text'] if turn['own'] else ''}"
            self.digest.update(f"{chr(10) if self.said else ''}{said}".encode())
            self.said = True

    def row(self) -> dict:
        audit = "".join(self.audit) + self.closes
        cost = self.cost + sum(audit.count(edit) * cost for edit, cost in
                               ((REROLE, REROLE_COST), (DELETE, DELETE_COST), (INSERT, INSERT_COST)))
        return {"conv_id": self.id, "gaps": self.gaps, **self.faults, "illegal": self.illegal, "cost": cost,
                "audit": audit, "repaired_sha256": self.digest.hexdigest()}


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()),
                     ("repaired_sha256", pa.string())])


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if current is None or current.id != row["id"]:
                done += [current.row()] if current else []
                current = _Summary(row["id"])
            current.add(row)
        yield from pa.Table.from_pylist(done, _REPORT).to_batches()
    if current:
        yield from pa.Table.from_pylist([current.row()], _REPORT).to_batches()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as one space, and rows with a null id are one conversation.
    ``conversations`` lists ids that are reported even if no row is left of them.
    A conversation's rows pass through one task one by one, as its digest needs
    them in order; none of them is held.
    """
    rows = edited(turns, block_rows).select("id", "number", "turn", "role", "text", "fault", "edits", "closes", "put")
    report = (rows.repartition("id").sortWithinPartitions("id", "number")
              .mapInArrow(_summarise, "conv_id bigint, " + ", ".join(f"{c} bigint" for c in _COUNTS)
                          + ", audit string, repaired_sha256 string"))
    if conversations is None:
        return report
    known = conversations.select(F.col("conv_id").cast("long").alias("known")).distinct()
    return (known.join(report, F.col("known").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("known").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in _COUNTS],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
