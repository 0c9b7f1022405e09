"""How messages change and spread: edits that alter what a message says, and texts that channels copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threatlens.functions import iocs, sentiment
from threatlens.functions import patterns as P

KEY = ["channel", "message_id"]


def edit_drift(snapshots: DataFrame) -> DataFrame:
    """Fetches whose text differs from the message's fetch before, together with its indicators or its
    threat level.

    ``added`` and ``removed`` list the indicator values gained and lost. A level counts as changed only if
    both scores are known. An edit that is undone later gives two rows; repeated rows count once.
    """
    fetched = snapshots.select(*KEY, "fetched_at", "text", "compound").dropDuplicates([*KEY, "fetched_at"])
    before = Window.partitionBy(*KEY).orderBy("fetched_at")
    pairs = (fetched.withColumn("last", F.lag(F.struct("fetched_at", "text", "compound")).over(before))
             .where("last is not null and not (text <=> last.text)"))
    found = pairs.select(*KEY, "fetched_at", F.col("last.fetched_at").alias("previous_fetched_at"),
                         F.array_distinct(iocs.typed_iocs_collect("text")).alias("now"),
                         F.array_distinct(iocs.typed_iocs_collect("last.text")).alias("then"),
                         sentiment.threat_level("last.compound", "collect").alias("level_before"),
                         sentiment.threat_level("compound", "collect").alias("level_after"))

    def values(of: str, without: str) -> F.Column:
        return F.array_sort(F.transform(F.array_except(of, without), lambda i: i["value"]))

    return (found.select(*KEY, "fetched_at", "previous_fetched_at", values("now", "then").alias("added"), values("then", "now").alias("removed"), "level_before", "level_after")
            .where((F.size("added") > 0) | (F.size("removed") > 0) | (F.col("level_before") != F.col("level_after"))))


def repost_flow(current: DataFrame) -> DataFrame:
    """Which channel posts the texts of which other first, how many, and how much later.

    A text belongs to the channel that posted it first (of equal times the first by name); every other
    channel's first post of it is a repost. ``median_delay`` is in seconds. Blank texts don't count.
    """
    written = current.where(F.length(F.regexp_replace("text", P.STRIP, "")) > 0)
    # A digest stands for the text, so that long ones are not shuffled.
    posts = written.groupBy(F.sha2("text", 256).alias("digest"), "channel").agg(F.min("ts").alias("ts"))
    sources = posts.groupBy("digest").agg(F.min(F.struct("ts", "channel")).alias("source"), F.count("*").alias("channels")).where("channels > 1")
    reposts = posts.join(sources, "digest").where("channel <> source.channel")
    delay = (F.unix_micros("ts") - F.unix_micros("source.ts")) / 1_000_000
    return (reposts.select(F.col("source.channel").alias("source_channel"), "channel", "ts", delay.alias("delay"))
            .groupBy("source_channel", "channel")
            .agg(F.count("*").alias("texts"), F.min("ts").alias("first_repost"), F.max("ts").alias("last_repost"), F.median("delay").alias("median_delay")))
