"""Merging a delivery of archive rows into stored messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.session import written
from threatlens.sources.archive import ARCHIVE_COLUMNS, KEY, current_messages

# Keys of stored messages that a delivery brings again are broadcast up to this many.
AGAIN_LIMIT = 1_000_000


def merge_delivery(stored: DataFrame, cursor: DataFrame, delivery: DataFrame) -> DataFrame:
    """All stored and delivered messages, one row each, and what the delivery did to them.

    The row with the greatest ``fetched_at`` stays; an equal one changes nothing. ``outcome`` is
    ``added``, ``edited`` (stored before, and its text changes), ``unchanged``, or null where the message
    was not delivered. ``late`` marks added messages that are not after their channel's ``last_ts`` in
    ``cursor``, which a pull by cursor would miss.

    Most stored messages are not delivered again. Only their keys are shuffled to find that out; the
    messages themselves stay where they are.
    """
    again = written(stored.select(*KEY).join(delivery.select(*KEY).distinct(), KEY, "left_semi"), "delivered-again")
    if again.limit(AGAIN_LIMIT + 1).count() > AGAIN_LIMIT:
        return _merged(stored, cursor, delivery)
    merged = _merged(stored.join(F.broadcast(again), KEY, "left_semi"), cursor, delivery)
    others = stored.join(F.broadcast(again), KEY, "left_anti").select(*ARCHIVE_COLUMNS, F.lit(None).cast("string").alias("outcome"), F.lit(False).alias("late"))
    return merged.unionByName(others)


def _merged(stored: DataFrame, cursor: DataFrame, delivery: DataFrame) -> DataFrame:
    fresh = (current_messages(delivery).join(cursor.select("channel", "last_ts"), "channel", "left")
             .select(*KEY, F.struct(*ARCHIVE_COLUMNS).alias("new"), "last_ts"))
    both = stored.select(*KEY, F.struct(*ARCHIVE_COLUMNS).alias("old")).join(fresh, KEY, "full")
    newer = F.col("old").isNull() | (F.col("new.fetched_at") > F.col("old.fetched_at"))
    outcome = (F.when(F.col("new").isNull(), None).when(F.col("old").isNull(), "added")
               .when(F.col("row.text").eqNullSafe(F.col("old.text")), "unchanged").otherwise("edited"))
    return (both.withColumn("row", F.when(newer, F.col("new")).otherwise(F.col("old")))
            .select("row.*", outcome.alias("outcome"),
                    (F.col("old").isNull() & F.coalesce(F.col("new.ts") <= F.col("last_ts"), F.lit(False))).alias("late")))


def newest_delivered(cursor: DataFrame, delivery: DataFrame) -> DataFrame:
    """Each channel's greatest posting time (``last_ts``) in the cursor or the delivery."""
    fresh = delivery.groupBy("channel").agg(F.max("ts").alias("last_ts"))
    return cursor.select("channel", "last_ts").unionByName(fresh).groupBy("channel").agg(F.max("last_ts").alias("last_ts"))
