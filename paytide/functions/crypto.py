"""Keyed hashing as a Spark expression."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The block size of SHA-256 and the two padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def derive_key(secret: str, purpose: str) -> bytes:
    """Derive a 256-bit key from ``secret``. Keys for different purposes are independent."""
    if not secret:
        raise ValueError("The secret must not be empty")
    return hmac.digest(secret.encode(), purpose.encode(), hashlib.sha256)


def hmac_sha256(spark: SparkSession, key: bytes, text: Column) -> Column:
    """Return the HMAC-SHA-256 of ``text`` under a derived key as 64 hex digits. Preserves nulls."""

    def hash_with_pad(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        return F.sha2(F.concat(_secret_column(spark, padded_key), message), 256)

    return hash_with_pad(
        _OUTER_PAD, F.unhex(hash_with_pad(_INNER_PAD, text.cast("binary")))
    )


def _secret_column(spark: SparkSession, value: bytes) -> Column:
    """Wrap a secret in a scalar subquery. A literal would leak into query plans and event logs."""
    return spark.createDataFrame(pyarrow.table({"value": [value]})).scalar()
