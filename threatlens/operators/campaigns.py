"""What indicators tell over time and across channels: campaigns, reuse, and indicators that go unseen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.operators.clustering import components
from threatlens.operators.indicators import explode_iocs, ioc_sightings, message_iocs
from threatlens.operators.messages import filter_keywords
from threatlens.operators.sequence import with_sequence
from threatlens.session import checkpoint_root

IOC = ["ioc_type", "value"]
MESSAGE = ["channel", "message_id"]
SIGHTING = [*IOC, "first_seen", "last_seen", "messages", "channels"]


def trace_campaigns(current: DataFrame, max_channels: int = 50) -> tuple[DataFrame, DataFrame]:
    """Campaigns, and their members: groups of messages connected by common indicators over any number of steps.

    Indicators in more than ``max_channels`` channels connect nothing. A campaign is named by its first
    message by time, channel and id. Indicators are the vertices; a message connects its own to the first
    of them, so that a common indicator makes no pairs of messages.
    """
    checkpoint_root(current.sparkSession)
    carried = message_iocs(current).distinct()
    spread = carried.select(*IOC, "channel").distinct().groupBy(*IOC).agg(F.count("*").alias("channels"))
    rare = with_sequence(spread.where(F.col("channels") <= max_channels).select(*IOC), IOC, "vid")
    carried = carried.join(rare, IOC).select(*MESSAGE, "ts", "vid").checkpoint()
    messages = carried.groupBy(*MESSAGE, "ts").agg(F.min("vid").alias("vid_a"))
    edges = (carried.join(messages.select(*MESSAGE, "vid_a"), MESSAGE).where("vid <> vid_a")
             .select("vid_a", F.col("vid").alias("vid_b")).distinct())
    # Only indicators that share a message with another need a search; any other is a group of its own.
    touched = edges.select(F.col("vid_a").alias("vid")).unionByName(edges.select(F.col("vid_b").alias("vid"))).distinct()
    labels = (carried.select("vid").distinct().join(components(touched, edges), "vid", "left")
              .select("vid", F.coalesce("label", "vid").alias("label")))

    placed = messages.join(labels.withColumnRenamed("vid", "vid_a"), "vid_a").select(*MESSAGE, "ts", "label")
    first = F.min(F.struct("ts", *MESSAGE)).alias("first")
    groups = placed.groupBy("label").agg(first, F.max("ts").alias("last_seen"), F.count("*").alias("messages"),
                                         F.countDistinct("channel").alias("channels")).where("messages > 1")
    named = groups.join(labels.groupBy("label").agg(F.count("*").alias("indicators")), "label").select(
        "label", F.col("first.channel").alias("first_channel"), F.col("first.message_id").alias("first_message_id"),
        F.col("first.ts").alias("first_seen"), "last_seen", "messages", "channels", "indicators")
    members = placed.join(named.select("label", "first_channel", "first_message_id"), "label")
    return named.drop("label"), members.select("first_channel", "first_message_id", *MESSAGE)


def missed_by_keywords(current: DataFrame, keywords: Sequence[str] | DataFrame) -> DataFrame:
    """Sightings of the indicators that no message with a watch keyword carries."""
    kept = message_iocs(filter_keywords(current, keywords)).select(*IOC).distinct()
    return ioc_sightings(current).join(kept, IOC, "left_anti").select(*SIGHTING)


def restore_defanged(text: str) -> Column:
    """Undo the usual ways to disarm indicators: bracketed dots and colons, and hxxp for http."""
    dots = F.regexp_replace(text, r"(?i)\[(?:\.|dot)\]|\((?:\.|dot)\)", ".")
    marks = F.regexp_replace(dots, r"\[(:(?://)?)\]", "$1")
    return F.regexp_replace(F.regexp_replace(marks, "(?i)h(?:xx|tt)p://", "http://"), "(?i)h(?:xx|tt)ps://", "https://")


def recover_defanged(current: DataFrame) -> DataFrame:
    """Sightings, in restored texts, of indicators that no message carries as posted."""
    # A text that is restored to itself has no others than those posted.
    restored = current.withColumn("posted", F.col("text")).withColumn("text", restore_defanged("text")).where("text <> posted")
    posted = message_iocs(current).select(*IOC).distinct()
    return ioc_sightings(restored).join(posted, IOC, "left_anti").select(*SIGHTING)


def reuse_across_runs(batches: DataFrame) -> DataFrame:
    """Indicators that new posts bring in two or more runs (``run_started_at``) of the collector.

    A post is a channel name, date and message. It counts in the first run that stores the indicator for
    it, so that saving it again is no reuse.
    """
    post = ["channel_name", "date", "digest"]
    rows = batches.withColumn("digest", F.sha2("message", 256))
    stored = explode_iocs(rows, ["run_started_at"], keep=post).groupBy(*IOC, *post).agg(F.min("run_started_at").alias("run"))
    runs = stored.groupBy(*IOC, "run").agg(F.count("*").alias("posts"))
    return (runs.groupBy(*IOC).agg(F.min("run").alias("first_run"), F.max("run").alias("last_run"), F.count("*").alias("runs"),
                                   F.sum("posts").alias("posts"))
            .where("runs > 1").withColumn("gap_days", F.date_diff(F.to_date("last_run"), F.to_date("first_run"))))
