"""Fixed-size summaries of large key sets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.session import one_use, written

FILTER_BITS = 1 << 26
"""Usual size of a key filter: 8 MB, whatever the number of keys."""
MOST_BITS = 1 << 29


def key_filter(keys: DataFrame, key: Column, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit for every key (a long of evenly spread bits), set modulo ``bits``.

    The filter never misses a key. Other values pass with a chance that grows with the number of
    keys, so it only spares work: whoever uses it joins with the keys afterwards.
    """
    slot = F.pmod(key, F.lit(bits)).cast("long") + 1  # Spark's bitmaps count from 1
    buckets = (keys.select(slot.alias("slot"))
               .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    with one_use(keys.sparkSession):
        rows = buckets.collect()
    table = np.zeros(bits // 8, np.uint8)
    for row in rows:  # at most bits / 32,768 rows of 4 KB
        start = (row["bucket"] - 1) * 4096
        table[start : start + 4096] |= np.frombuffer(bytes(row["bits"]), np.uint8)
    return table


def recurring(rows: DataFrame, key: Column) -> np.ndarray:
    """A key filter of those keys that more than one row has, with eight bits a key up to ``MOST_BITS``.

    Only the keys are shuffled, so rows that share theirs with no other can be left out before whole rows are.
    """
    keys = written(rows.groupBy(key.alias("key")).count().where("count > 1").select("key"), "recurring-keys")
    number, bits = keys.count(), FILTER_BITS
    while bits < min(8 * number, MOST_BITS):
        bits *= 2
    return key_filter(keys, F.col("key"), bits)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys may be among those the filter was made from."""
    slot = np.mod(keys.astype(np.int64), 8 * len(table))
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
