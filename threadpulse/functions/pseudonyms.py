"""Pseudonyms for ids, and texts without links and mentions, for copies that leave the house."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LINK = r"(?i)https?://\P{IsWhite_Space}*"
MENTION = r"@[\p{L}\p{Nd}_]+"
_BLOCK = 64


class Pseudonyms:
    """HMAC-SHA256 of ids under a secret text, in hexadecimal digits.

    Equal ids get equal pseudonyms, and without the secret nobody can compute them. The keys made from
    it reach the tasks as a subquery, so that neither plans nor event logs show them.
    """

    def __init__(self, spark: SparkSession, secret: str):
        if not secret:
            raise ValueError("pseudonyms need a secret that is not empty")
        key = secret.encode()
        key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
        pads = [bytearray(byte ^ pad for byte in key) for pad in (0x36, 0x5C)]
        self._keys = spark.createDataFrame([tuple(pads)], "inner binary, outer binary")

    def of(self, value: Column) -> Column:
        """The pseudonym of a string; null stays null."""
        inner, outer = (self._keys.select(name).scalar() for name in ("inner", "outer"))
        digest = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
        return F.sha2(F.concat(outer, digest), 256)


def without_links_and_people(text: Column) -> Column:
    """Links become ``[link]``, then mentions become ``[person]``; other text stays as it is."""
    return F.regexp_replace(F.regexp_replace(text, LINK, "[link]"), MENTION, "[person]")
