"""HMAC-SHA256 (RFC 2104) implemented with Spark's built-in SHA-256."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# SHA-256 block size and the ipad and opad bytes from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C

Key = str | bytes


def padded_keys(key: Key) -> tuple[bytes, bytes]:
    """Return the inner and outer padded keys. Keys longer than a block are hashed first."""
    if not key:
        raise ValueError("the signing key is empty")
    key_bytes = key.encode() if isinstance(key, str) else key
    if len(key_bytes) > _BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()
    block = key_bytes.ljust(_BLOCK_BYTES, b"\0")
    return bytes(b ^ _INNER_PAD for b in block), bytes(b ^ _OUTER_PAD for b in block)


def hmac_sha256(spark: SparkSession, body: Column, key: Key) -> Column:
    """Compute the lowercase hex signature of ``body``. A null body is treated as empty."""
    inner_key, outer_key = (_secret_column(spark, block) for block in padded_keys(key))
    inner_hash = F.sha2(F.concat(inner_key, F.coalesce(body, F.lit(b""))), 256)
    return F.sha2(F.concat(outer_key, F.unhex(inner_hash)), 256)


def _secret_column(spark: SparkSession, value: bytes) -> Column:
    """Wrap a secret in a scalar subquery, since a literal would leak into plans and event logs."""
    return spark.createDataFrame(pa.table({"secret": [value]})).scalar()
