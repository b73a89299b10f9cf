"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions run inside whole-stage code generation with no Python in the hot
path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# An amount is an optional minus sign, digits, and an optional fraction.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Amounts stay text, as exact and as long as they were written, until they are
# summed (see exact_total) or shown as doubles.
AMOUNT_TYPE = StringType()

# A sale or card time: year-month-day hour:minute:second then a literal ".0";
# month to second may have one or two digits.
SALE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-5]?[0-9]\.0\z"

# An address passes the shape check when it starts with four dot-separated
# groups of one to three digits; nothing is checked after them.
IP_SHAPE_PATTERN = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}"

# White space for line files: space, tab, carriage return and line feed.
WHITESPACE = " \t\r\n"


def trim_ws(col: Column) -> Column:
    """Remove spaces, tabs, CR and LF from both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def amount_ok(text: Column) -> Column:
    """True when the trimmed text is a plain decimal number (null stays null)."""
    return trim_ws(text).rlike(AMOUNT_PATTERN)


def to_amount(text: Column) -> Column:
    """A valid amount text without outer white space, else null."""
    return F.when(amount_ok(text), trim_ws(text))


def parse_sale_time(text: Column) -> Column:
    """Instant of a ``yyyy-M-d H:m:s.0`` text read in UTC; null when absent or not a real time.

    The fields are assembled with an explicit UTC zone, so the result does not
    depend on the session time zone.
    """
    parts = F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0))

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    built = F.try_make_timestamp(part(0), part(1), part(2), part(3), part(4),
                                 F.get(parts, 5).try_cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(text.rlike(SALE_TIME_PATTERN), built)


MICROS_PER_DAY = 86_400_000_000

# Epoch milliseconds that fit a Spark timestamp (microseconds in a long).
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def millis_to_timestamp(millis: Column) -> Column:
    """Instant of an epoch-milliseconds value; null when out of range instead of failing."""
    return F.when(F.abs(millis) <= F.lit(MAX_EPOCH_MILLIS), F.timestamp_millis(millis))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def ws_tokens(line: Column) -> Column:
    """Tokens of a line split on runs of white space, with no empty tokens."""
    return F.regexp_extract_all(line, F.lit(r"[^ \t\r\n]+"), F.lit(0))


def ip_shape_ok(ip: Column) -> Column:
    """Address shape check; false for a missing address."""
    return F.coalesce(ip.rlike(IP_SHAPE_PATTERN), F.lit(False))


def has_token(text: Column, token: str, sep: str = " ") -> Column:
    """Whether ``text`` split on ``sep`` holds ``token`` as a whole piece; false for null."""
    return F.coalesce(F.array_contains(F.split(text, F.lit(sep), -1), F.lit(token)), F.lit(False))


def amount_digits(amount: Column) -> tuple[Column, Column]:
    """Whole part and signed fraction of an amount text as decimals; null where it has none, or over 38 whole digits."""
    sign = F.when(amount.startswith("-"), F.lit("-0.")).otherwise(F.lit("0."))
    whole = F.substring_index(amount, ".", 1).try_cast("decimal(38,0)")
    return whole, F.when(amount.contains("."), F.concat(sign, F.substring_index(amount, ".", -1)).cast("decimal(28,24)"))


def digits_total(wholes: Column, fractions: Column) -> Column:
    """Sums of whole parts and of fractions, taken together as a double."""
    return F.coalesce((wholes.try_cast("decimal(38,24)") + fractions).cast("double"),
                      wholes.cast("double") + fractions.cast("double"))


def exact_total(amount: Column) -> Column:
    """Exact sum of amount texts, returned as a double (0.0 for no values).

    Whole and fraction digits are summed as decimals of their own, so neither
    limits the other.  Only where the whole digits fit no decimal (38 digits)
    is the sum one of doubles.
    """
    whole, fraction = amount_digits(amount)
    wholes, fractions = F.try_sum(whole), F.coalesce(F.sum(fraction), F.lit(0).cast("decimal(38,24)"))
    exact = digits_total(wholes, fractions)
    return F.coalesce(F.when(F.count(whole) == F.count(amount), exact), F.sum(amount.cast("double")), F.lit(0.0))


def json_objects(text: Column, fields: str) -> Column:
    """The JSON objects that ``text`` consists of, as an array of structs with ``fields``.

    Reading the text as the inside of an array shows what follows its first
    object; Spark's reader would ignore that.  Null where the text is not JSON.
    """
    whole = F.when(text.rlike(r"\}[ \t\r\n]*\z"), F.concat(F.lit("["), text, F.lit("]")))
    return F.from_json(whole, f"array<struct<{fields}>>", {"allowSingleQuotes": "false"})


def only_one(objects: Column) -> Column:
    """The object of a text that is one JSON object, else null."""
    return F.when(F.size(objects) == 1, F.get(objects, 0))
