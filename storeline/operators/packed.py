"""Operators over the packed wide-column export (``row_key``, ``cells``).

Each export record holds one sale: ``cells`` is one JSON object per line with
``row``, ``family``, ``qualifier``, ``timestamp`` (epoch milliseconds as text),
``type`` and ``value``.

Plan shape: every record is parsed once, in the scan stage, into an array of
cell structs with Spark's JSON reader; all projections are array expressions
over that array, so no cell is exploded and nothing is shuffled before the
projection.  Only the narrow projected columns are shuffled, once, by
``row_key`` to pick the newest delivery of each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.text import (AMOUNT_PATTERN, AMOUNT_TYPE, json_objects, millis_to_timestamp, only_one,
                                      parse_sale_time, to_amount, trim_ws)

# Fields read from each JSON line.
CELL_FIELDS = "family string, qualifier string, timestamp string, value string"

# The sales family and the four qualifiers a sale is projected from.
SALES_FAMILY = "info"
SALE_TIME = "cdmselldate"
MEMBER_NO = "cdmno"
AMOUNT = "cdmxfje"
SPEND_STORE = "cdmxfmktid"
SALE_QUALIFIERS = (SALE_TIME, MEMBER_NO, AMOUNT, SPEND_STORE)


def parse_records(packed: DataFrame) -> DataFrame:
    """Add the parsed cell array, the sale fields and the version and validity columns.

    Adds ``lines`` (text lines), ``objs`` (parsed lines; null for a line that
    is not one JSON object), ``cells_ok`` (only the JSON objects), ``info`` (objects of the sales family), ``version_ts`` (greatest
    cell timestamp, null when none), ``version_hash`` (tie-break between
    different deliveries with the same timestamp), ``bad_lines``, the last
    value of each sale qualifier (``t_time``, ``t_member``, ``t_amount``,
    ``t_store``), ``amount_text`` (amount as written, null when absent or
    unreadable) and ``reason`` (why the record is unusable, null when usable).

    Each derived value is its own projection, so an expensive lookup used by
    several outputs is evaluated once per record.
    """
    lines = F.split(F.col("cells"), "\n", -1)
    good = F.filter(F.col("objs"), lambda o: o.isNotNull())
    trimmed = F.col("t_amount_trim")
    return (packed
            .withColumn("lines", lines)
            .withColumn("at_once", objects_at_once(F.col("cells"), F.col("lines")))
            .withColumn("objs", F.when(F.size("at_once") == F.size("lines"), F.col("at_once"))
                        .otherwise(line_objects(F.col("lines"))))
            .withColumn("cells_ok", good)
            .withColumn("bad_lines", F.size(F.col("lines")) - F.size(F.col("cells_ok")))
            .withColumn("info", F.filter(F.col("cells_ok"), lambda o: o["family"] == F.lit(SALES_FAMILY)))
            .withColumn("version_ts", F.array_max(F.transform(
                F.col("cells_ok"), lambda o: o["timestamp"].try_cast("bigint"))))
            .withColumn("version_hash", F.xxhash64("cells"))
            .withColumn("t_time", last_value(F.col("info"), SALE_TIME))
            .withColumn("t_member", last_value(F.col("info"), MEMBER_NO))
            .withColumn("t_amount", last_value(F.col("info"), AMOUNT))
            .withColumn("t_store", last_value(F.col("info"), SPEND_STORE))
            .withColumn("t_amount_trim", trim_ws(F.col("t_amount")))
            .withColumn("amount_text", F.when(trimmed.rlike(AMOUNT_PATTERN), trimmed))
            .withColumn("reason", bad_reason()))


def line_objects(lines: Column) -> Column:
    """The JSON object that each line consists of, null for other lines."""
    return F.transform(F.transform(lines, lambda line: json_objects(line, CELL_FIELDS)), only_one)


def objects_at_once(cells: Column, lines: Column) -> Column:
    """The JSON objects of a whole record, with one reader instead of one for each line.

    Where there are as many objects as lines, they equal :func:`line_objects`:
    every line starts an object, and no array inside one can go on in the next
    line, as the text closes none.  Null where the text is not like that.
    """
    plain = F.forall(lines, lambda line: line.startswith("{")) & ~cells.contains("]")
    array = F.concat(F.lit("["), F.array_join(lines, ",\n"), F.lit("]"))
    return F.from_json(F.when(plain, array), f"array<struct<{CELL_FIELDS}>>", {"allowSingleQuotes": "false"})


def last_value(cells: Column, qualifier: str) -> Column:
    """Value of the last cell with ``qualifier`` in ``cells`` (later line wins); null if absent."""
    matches = F.filter(cells, lambda o: o["qualifier"] == F.lit(qualifier))
    return F.try_element_at(matches, F.lit(-1))["value"]


def has_qualifier(cells: Column, qualifier: str) -> Column:
    return F.exists(cells, lambda o: o["qualifier"] == F.lit(qualifier))


def is_empty(cells: Column) -> Column:
    return trim_ws(cells) == F.lit("")


def bad_reason() -> Column:
    """Why a parsed record cannot be projected, or null when it can.

    An empty text is a bad line too, so only texts with bad lines are trimmed.
    """
    bad_text = F.when(is_empty(F.col("cells")), F.lit("empty_cells")).otherwise(F.lit("bad_json"))
    return (F.when(F.col("bad_lines") > 0, bad_text)
            .when(F.col("t_amount").isNotNull() & F.col("amount_text").isNull(), F.lit("bad_amount")))


def sales_payload(strict: bool = False) -> dict[str, Column]:
    """Projected sale columns of a parsed record (before version selection).

    Missing cells default to day ``'0'``, member ``'0'``, amount 0 and store
    ``'0'``; with ``strict`` a record lacking any of the four becomes all
    defaults.  The amount is text, as exact as it was written.
    """
    day = F.coalesce(F.substring(F.col("t_time"), 1, 10), F.lit("0"))
    member = F.coalesce(F.col("t_member"), F.lit("0"))
    amount = F.coalesce(F.col("amount_text"), F.lit(0).cast(AMOUNT_TYPE))
    store = F.coalesce(F.col("t_store"), F.lit("0"))
    if strict:
        complete = F.lit(True)
        for q in SALE_QUALIFIERS:
            complete = complete & F.coalesce(has_qualifier(F.col("info"), q), F.lit(False))
        day = F.when(complete, day).otherwise(F.lit("0"))
        member = F.when(complete, member).otherwise(F.lit("0"))
        amount = F.when(complete, amount).otherwise(F.lit(0).cast(AMOUNT_TYPE))
        store = F.when(complete, store).otherwise(F.lit("0"))
    return {
        "sale_day": day,
        "member_no": member,
        "amount": amount,
        "spend_store": store,
        "reason": F.col("reason"),
        # the raw text travels only for quarantined records
        "bad_cells": F.when(F.col("reason").isNotNull(), F.col("cells")),
    }


def latest_versions(parsed: DataFrame, payload: dict[str, Column]) -> DataFrame:
    """One row per ``row_key``: ``payload`` of the delivery with the greatest cell timestamp.

    A delivery without any timestamp ranks lowest; identical repeats collapse.
    The payload is computed before the shuffle, so only it travels, and
    repeats inside a partition are merged by the map-side partial aggregate.
    """
    value = F.struct(*[c.alias(name) for name, c in payload.items()])
    order = F.struct(F.col("version_ts"), F.col("version_hash"))
    return (parsed
            .select("row_key", value.alias("v"), order.alias("o"))
            .groupBy("row_key")
            .agg(F.max_by("v", "o").alias("v"))
            .select("row_key", "v.*"))


def sale_versions(packed: DataFrame, strict: bool = False) -> DataFrame:
    """Newest delivery per row key, projected to a sale, with ``reason`` for bad ones.

    Columns: ``row_key, sale_day, member_no, amount (text), spend_store,
    reason, bad_cells``.  ``reason`` is null for a sale that can be used.
    """
    return latest_versions(parse_records(packed), sales_payload(strict))


def sale_written_payload() -> dict[str, Column]:
    """Sale time, latest write time and validity of a parsed record."""
    return {
        "sold_at": parse_sale_time(F.col("t_time")),
        "written_at": millis_to_timestamp(F.col("version_ts")),
        "reason": F.col("reason"),
    }


def ragged_payload() -> dict[str, Column]:
    """Values of the four sale qualifiers in line order, without defaults."""
    wanted = F.filter(F.col("info"), lambda o: o["qualifier"].isin(*SALE_QUALIFIERS))
    vals = F.transform(wanted, lambda o: (
        F.when(o["qualifier"] == F.lit(SALE_TIME), F.substring(o["value"], 1, 10))
        .when(o["qualifier"] == F.lit(AMOUNT), trim_ws(o["value"]))
        .otherwise(o["value"])))
    return {"vals": vals, "reason": F.col("reason")}


# Line positions (0-based, all families) of the positional projection.
POSITION_MEMBER, POSITION_DAY, POSITION_AMOUNT, POSITION_STORE = 10, 12, 19, 20


def positional_payload() -> dict[str, Column]:
    """Day, member, amount and store read from fixed line positions."""
    objs = F.col("objs")

    def at(i: int) -> Column:
        return F.try_element_at(objs, F.lit(i + 1))["value"]

    amount_text = at(POSITION_AMOUNT)
    short = F.size(F.col("lines")) < POSITION_STORE + 1
    reason = (F.when(short, F.lit("short_row"))
              .when(F.col("bad_lines") > 0, F.lit("bad_json"))
              .when(to_amount(amount_text).isNull(), F.lit("bad_amount")))
    return {
        "sale_day": F.substring(at(POSITION_DAY), 1, 10),
        "member_no": at(POSITION_MEMBER),
        "amount": to_amount(amount_text),
        "spend_store": at(POSITION_STORE),
        "reason": reason,
    }


def decoded_payload() -> dict[str, Column]:
    """Every line of the record with its position, for the long cell table."""
    cells = F.transform(F.col("objs"), lambda o, i: F.struct(
        i.alias("pos"), o["family"].alias("family"), o["qualifier"].alias("qualifier"),
        o["value"].alias("value"), o["timestamp"].alias("timestamp"),
        o.isNotNull().alias("is_object")))
    return {"cells_arr": cells}
