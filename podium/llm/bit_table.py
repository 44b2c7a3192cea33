"""Bit tables of fixed size that tell which keys may be in a set.

A table holds one bit for each leading-bit pattern of evenly spread 64-bit keys.
It never misses a key of the set but may accept others, so it only spares work
that a later exact step would discard.  Its size does not depend on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

BITS = 26
_BUCKET_BYTES = 1 << 12  # of Spark's bitmaps


def bit_tables(rows: DataFrame, key: str, *conditions: Column) -> list[np.ndarray]:
    """One table for each condition, with the keys of the rows that meet it."""
    slot = F.shiftrightunsigned(key, 64 - BITS) + 1  # buckets are numbered from 1
    flags = {f"c{i}": F.when(condition, F.bitmap_bit_position("slot")) for i, condition in enumerate(conditions)}
    found = rows.withColumn("slot", slot).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        *[F.bitmap_construct_agg(flag).alias(name) for name, flag in flags.items()]).toArrow()
    tables = [np.zeros(1 << (BITS - 3), np.uint8) for _ in flags]
    for name, table in zip(flags, tables):
        for bucket, part in zip(found.column("bucket").to_pylist(), found.column(name).to_pylist()):
            table[(bucket - 1) * _BUCKET_BYTES:bucket * _BUCKET_BYTES] = np.frombuffer(part, np.uint8)
    return tables


def held(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned keys the table accepts."""
    slot = keys >> np.uint64(64 - BITS)
    return (table[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
