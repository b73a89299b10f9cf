"""The register of switch serial numbers in captured transcripts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIAL, MODEL = "DEVICE_SERIAL_NUMBER", "DEVICE_NAME"
_SLOT = r"[ \t]*Slot ([0-9]+):[ \t]*(?:\r\n|\z)"


def units(transcripts: DataFrame) -> DataFrame:
    """One row per unit of a stack (``unit``, its place in the transcript) with ``slot``, ``serial`` and ``model``.

    A ``Slot N:`` line starts a unit; lines before the first belong to a unit
    without slot.  Of several values with one label, the first that is not empty
    counts.
    """
    parts = F.split("transcript", rf"(?:\A|\r\n)(?={_SLOT})", -1)
    lines = F.split("text", "\r\n", -1)

    def labelled(label: str) -> Column:
        def value(line: Column) -> Column:
            return F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))

        found = F.filter(lines, lambda x: x.contains(":") & (F.btrim(F.substring_index(x, ":", 1), F.lit(" \t")) == label) & (value(x) != ""))
        return value(F.get(found, 0))

    return (transcripts.select("capture_id", "ip", "captured_at", F.posexplode(parts).alias("unit", "text"))
            .select("capture_id", "ip", "captured_at", "unit", F.nullif(F.regexp_extract("text", rf"\A{_SLOT}", 1), F.lit("")).alias("slot"),
                    labelled(SERIAL).alias("serial"), labelled(MODEL).alias("model")))


def serial_register(transcripts: DataFrame) -> DataFrame:
    """Per serial number: where it was last seen, since when, how often and at how many addresses."""
    latest = F.max_by(F.struct("ip", "slot", "model"), F.struct("captured_at", "capture_id", -F.col("unit")))
    return (units(transcripts).where("serial IS NOT NULL").groupBy("serial")
            .agg(latest.alias("latest"), F.min("captured_at").alias("first_seen_at"), F.max("captured_at").alias("last_seen_at"),
                 F.count_distinct("capture_id").alias("captures"), F.count_distinct("ip").alias("addresses"))
            .select("serial", "latest.*", "first_seen_at", "last_seen_at", "captures", "addresses"))
