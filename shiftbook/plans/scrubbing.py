"""A copy of the sign-ups that can be shared outside the campaign."""

from __future__ import annotations

import hashlib
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 64  # bytes that SHA-256 takes in at once


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in hexadecimal digits, from built-in functions; NULL stays NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))), 256)


def scrubbed_signups(p: DataFrame, secret: str | None = None) -> DataFrame:
    """Sign-ups without names and phones, and with keys in place of people and recruiters.

    The same ``secret`` gives the same keys in every run, so histories continue in a later
    copy; without it nobody can find an id by hashing all of them.  Without a ``secret`` a
    new one is drawn and forgotten.  Keep plans and event logs of the run as private as
    the secret, since they show what it was turned into.  Titles of events are free text
    and stay as they are."""
    secret = secret or token_hex(32)
    return p.select(keyed_hash(F.concat(F.lit("person:"), F.col("vanid").cast("string")), secret).alias("person_key"),
                    keyed_hash(F.concat(F.lit("recruiter:"), F.col("recruited_by")), secret).alias("recruiter_key"),
                    "event", "date", "time", "status", "role", "signup_date")
