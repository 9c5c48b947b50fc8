"""Deterministic surrogate values derived from a secret-keyed hash.

``rand()`` and ``uuid()`` change with partitioning and retries; a keyed SHA-256 of the
original value gives the same surrogate on every run and every executor for one
secret, and unrelated surrogates for another secret.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hash(secret: str, salt: str, *cols: Column) -> Column:
    """Hex SHA-256 of secret, salt and the values (NULL parts as empty text)."""
    parts = [F.lit(secret), F.lit(salt)] + [F.coalesce(c.cast("string"), F.lit("")) for c in cols]
    return F.sha2(F.concat_ws("\u001f", *parts), 256)


def _bits(h: Column, start: int) -> Column:
    """A non-negative 60-bit integer from 15 hex digits of ``h`` starting at ``start`` (1-based)."""
    return F.conv(F.substring(h, start, 15), 16, 10).cast("bigint")


def surrogate_int(secret: str, salt: str, key: Column, low: int, high: int) -> Column:
    """Uniform-looking integer in [low, high] (inclusive)."""
    return (F.lit(low) + F.pmod(_bits(keyed_hash(secret, salt, key), 1), F.lit(high - low + 1))).cast("bigint")


def surrogate_uuid(secret: str, salt: str, key: Column) -> Column:
    """Lower-case version-4 UUID text laid out from the keyed hash."""
    h = keyed_hash(secret, salt, key)
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]),
                           (F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12),
    )


def surrogate_timestamp_text(secret: str, salt: str, key: Column, start: str, days: int) -> Column:
    """ISO text ``yyyy-MM-ddTHH:mm:ss.SSSZ`` at a keyed offset within ``days`` days after ``start``."""
    seconds = surrogate_int(secret, salt, key, 0, days * 86400 - 1)
    ts = F.timestamp_add("SECOND", seconds, F.lit(start).cast("timestamp_ntz"))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z"))
