"""Bloom filters as tables of bitmaps, made and read with SQL functions.

A filter has a bounded size, so it can be broadcast whatever the corpus size.
Past that size it lets more rows through needlessly; it never loses one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MOST_BITS = 1 << 29  # 64 MB
_CHUNK = 32768  # bits of one bitmap of bitmap_construct_agg


def bits_for(keys: int) -> int:
    """Size of a filter for so many keys: a power of two."""
    return min(1 << max(15, math.ceil(math.log2(BITS_PER_KEY * max(keys, 1)))), MOST_BITS)


def bitmaps(slots: DataFrame) -> DataFrame:
    """Bitmaps with the bits of column ``slot`` set: at most ``MOST_BITS / 8`` bytes."""
    return slots.groupBy((F.col("slot") / _CHUNK).cast("long").alias("chunk")).agg(
        F.expr(f"bitmap_construct_agg(slot % {_CHUNK})").alias("bitmap")
    )


def with_bit(rows: DataFrame, slot: Column, bits: DataFrame, name: str) -> DataFrame:
    """``rows`` and whether the bit at ``slot`` is set, as column ``name``; nothing is shuffled."""
    part = F.broadcast(bits.select(F.col("chunk").alias("_chunk"), F.col("bitmap").alias("_bitmap")))
    place = slot % _CHUNK
    byte = F.conv(F.hex(F.substring(F.col("_bitmap"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0, F.lit(False))
    joined = rows.join(part, (slot / _CHUNK).cast("long") == F.col("_chunk"), "left")
    return joined.withColumn(name, is_set).drop("_chunk", "_bitmap")


def keep_listed(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """Rows whose ``key`` is probably in ``listed`` (same column name): all that are, and few others.

    Meant to come before a join with ``listed``, so that only rows that matter are shuffled.
    """
    size = bits_for(listed.count())
    slot = F.pmod(F.xxhash64(key), F.lit(size))
    return with_bit(rows, slot, bitmaps(listed.select(slot.alias("slot"))), "_listed").where("_listed").drop("_listed")
