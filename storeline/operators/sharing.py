"""Packed sales without personal data, for people outside the company.

Names and phone numbers are emptied.  Card numbers become keyed digests
(HMAC-SHA-256): sales of one card stay together, but only who has the secret can
tell which pseudonym a card number gets.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeline.operators.members import NO_CARD
from storeline.operators.packed import MEMBER_NO

EMPTIED = ("cdmmemname", "cdmmobile")


def keyed_digest(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of ``text`` in hex.

    The query plan holds the key, so plans and event logs of such a job are as
    secret as the key itself.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def without_personal_data(secret: str) -> Column:
    """Cells of a parsed record (see :func:`~storeline.operators.packed.parse_records`) with the personal values replaced.

    All other lines keep their text, and the changed ones all their other fields.
    """
    def line(text: Column, cell: Column) -> Column:
        value = cell["value"]
        shared = (F.when(cell["qualifier"].isin(*EMPTIED), F.lit(""))
                  .when((cell["qualifier"] == MEMBER_NO) & (value != NO_CARD), keyed_digest(value, secret)))
        fields = F.from_json(text, "map<string,variant>", {"allowSingleQuotes": "false"})
        changed = F.transform_values(fields, lambda name, old: F.when(name == "value", shared.cast("variant")).otherwise(old))
        return F.when(value.isNull() | shared.isNull(), text).otherwise(F.to_json(changed))

    return F.array_join(F.zip_with("lines", "objs", line), "\n")
