"""Incremental pulls against a per-channel cursor table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_COLUMNS = ["channel", "channel_id", "channel_title", "message_id", "sender_id", "ts", "text"]


def messages_since_cursor(current: DataFrame, cursor: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages strictly newer than their channel's cursor, and the advanced cursor table.

    A channel without a cursor row, or with a null ``last_ts``, keeps everything; a message
    exactly at the cursor is dropped. The new cursor holds one row per channel: the greatest of
    its old value and the kept times; channels seen for the first time are added.
    """
    cur = cursor.select("channel", "last_ts")
    joined = current.join(cur, "channel", "left")
    kept = joined.where(F.col("last_ts").isNull() | (F.col("ts") > F.col("last_ts"))).select(
        *ARCHIVE_COLUMNS)
    return kept, advance_cursor(cursor, kept)


def advance_cursor(cursor: DataFrame, emitted: DataFrame) -> DataFrame:
    """Upsert (channel, last_ts): each channel's cursor moves to the greatest of its old value
    and the newest ``ts`` among ``emitted`` rows; new channels are added, others keep theirs."""
    newest = emitted.groupBy("channel").agg(F.max("ts").alias("kept_ts"))
    return (cursor.select("channel", "last_ts").join(newest, "channel", "full")
            .select("channel", F.greatest("last_ts", "kept_ts").alias("last_ts")))
