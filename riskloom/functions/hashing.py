"""Keyed hashing: reproducible per-row draws that do not depend on row order.

``H(salt, key)`` is the integer value of the first eight hex digits of
``md5(salt + ':' + key)``, a number in ``[0, 2**32)``.  Every random choice
(splits, folds, censoring times, sampling) uses its own salt, so draws are
independent of each other and of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 32


def keyed_hash(salt: str, key: Column | str) -> Column:
    """H(salt, key) as a bigint in [0, 2**32)."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(salt + ":"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_hash_sql(salt: str, key_sql: str) -> str:
    """The same hash written for DuckDB, for use in reference SQL."""
    return (f"cast(concat('0x', substr(md5(concat('{salt}:', cast({key_sql} as varchar))), 1, 8))"
            " as bigint)")
