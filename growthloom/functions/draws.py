"""Deterministic hash-based sampling by key, stable across retries, reruns and file layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS = 8
_HASH_RANGE = 16**_HEX_DIGITS


def md5_uniform(salt: str | int, key_col: str) -> Column:
    """Hash a key to a uniform value in [0, 1) that is reproducible outside Spark. Null keys return null.

    The value is the first eight hexadecimal digits of the MD5 of ``<salt>:<key>``, divided by 2^32.
    """
    return (
        F.conv(F.substring(salted_digest(salt, key_col), 1, _HEX_DIGITS), 16, 10).cast(
            "bigint"
        )
        / _HASH_RANGE
    )


def is_sampled(salt: str | int, key_col: str, fraction: float) -> Column:
    """Return true where the key's ``md5_uniform`` value is less than ``fraction``."""
    return salted_digest(salt, key_col) < digest_threshold(F.lit(float(fraction)))


def is_held_out(key_col: str, test_fraction: float) -> Column:
    """Flag about ``test_fraction`` of the keys as the test set. Assignments are stable as the table grows."""
    return is_sampled("split", key_col, test_fraction)


def salted_digest(salt: str | int, key_col: str) -> Column:
    """Return the salted key's MD5 hex digest. Comparing it costs half as much as converting it to a number."""
    return F.md5(F.concat(F.lit(f"{salt}:"), F.col(key_col).cast("string")))


def digest_threshold(fraction: Column) -> Column:
    """Return the exclusive string upper bound for digests whose uniform value is less than ``fraction``."""
    bound = F.ceil(F.greatest(fraction, F.lit(0)) * _HASH_RANGE)
    upper_sentinel = "g"
    return F.when(
        bound < _HASH_RANGE, F.format_string(f"%0{_HEX_DIGITS}x", bound)
    ).otherwise(upper_sentinel)


def fast_hash_uniform(salt: str | int, *key_cols: str) -> Column:
    """Hash keys to a 53-bit uniform value in [0, 1) with xxhash64. Use when only Spark must reproduce it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(str(salt)), *key_cols), 11) / 2.0**53
