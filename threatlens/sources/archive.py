"""The chat message archive: one current row per message, and the merged version table.

The archive holds one row per fetch. A message is identified by ``(channel, message_id)``; a
re-fetch lands as a new row with a later ``fetched_at``, and rows equal in
``(channel, message_id, fetched_at)`` are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEY = ["channel", "message_id"]
ARCHIVE_COLUMNS = ["channel", "channel_id", "channel_title", "message_id", "sender_id", "ts",
                   "text", "fetched_at", "edit_ts"]


def current_messages(archive: DataFrame) -> DataFrame:
    """The row with the greatest ``fetched_at`` per ``(channel, message_id)``.

    One shuffle keyed by message (so a busy channel spreads over all partitions) and a
    first-row-per-key window, which Spark runs as a group limit of one row on each side of the
    shuffle. Rows equal in key and ``fetched_at`` are copies, so any of them may be kept.
    """
    w = Window.partitionBy(*KEY).orderBy(F.col("fetched_at").desc())
    return (archive.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn"))


def _version_state(archive: DataFrame) -> DataFrame:
    """Per message: the chosen current row plus the state needed to merge later deliveries."""
    others = [c for c in ARCHIVE_COLUMNS if c not in KEY]
    text_key = F.coalesce(F.concat(F.lit("t"), F.col("text")), F.lit("n"))
    return archive.groupBy(*KEY).agg(
        F.max_by(F.struct(*others), F.col("fetched_at")).alias("_row"),
        F.array_sort(F.collect_set("fetched_at")).alias("fetches"),
        (F.count_distinct(text_key) > 1).alias("edited"),
    ).select(*KEY, "_row.*", "fetches", "edited")


def _finish_versions(state: DataFrame) -> DataFrame:
    return state.select(*ARCHIVE_COLUMNS, F.size("fetches").cast("long").alias("versions"),
                        "edited")


def latest_message_versions(archive: DataFrame) -> DataFrame:
    """One current row per message with ``versions`` (distinct fetch times) and ``edited``
    (more than one distinct text, null counting as a value)."""
    return _finish_versions(_version_state(archive))


def version_table(archive: DataFrame) -> DataFrame:
    """The stored form of the version table: current rows plus merge state (``fetches``)."""
    return _version_state(archive).select(*ARCHIVE_COLUMNS, "fetches", "edited")


def merge_versions(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge a later delivery of archive rows into a stored version table.

    The result equals ``version_table`` over both deliveries together: the fetch-time sets are
    unioned, the current row is the one with the greatest fetch time, and a message is edited
    when either side was, or the two sides' current texts differ.
    """
    fresh = version_table(delivery)
    others = [c for c in ARCHIVE_COLUMNS if c not in KEY]
    both = stored.select(*ARCHIVE_COLUMNS, "fetches", "edited").unionByName(fresh)
    text_key = F.coalesce(F.concat(F.lit("t"), F.col("text")), F.lit("n"))
    merged = both.groupBy(*KEY).agg(
        F.max_by(F.struct(*others), F.col("fetched_at")).alias("_row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("fetches")))).alias("fetches"),
        (F.bool_or("edited") | (F.count_distinct(text_key) > 1)).alias("edited"),
    )
    return merged.select(*KEY, "_row.*", "fetches", "edited").select(*ARCHIVE_COLUMNS, "fetches",
                                                                      "edited")


def finish_version_table(stored: DataFrame) -> DataFrame:
    """The public columns of a stored version table."""
    return _finish_versions(stored)
