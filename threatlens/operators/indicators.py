"""Indicator tables: stored lists flattened, sightings across the archive, shared indicators.

Aggregations over indicators are staged (per message, then per channel, then per indicator) so
that every step is partially aggregated before its shuffle; a very common indicator or a very
busy channel collapses to one row per map task instead of flooding one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions import iocs as X


def explode_iocs(batches: DataFrame, key_cols=("batch_file", "row_no"), keep=()) -> DataFrame:
    """One typed row per stored URL, IP and hash occurrence, numbered across the three lists
    (``keep`` passes further columns of the row through)."""
    def typed(col: str, typer) -> F.Column:
        return F.transform(X.split_list(col), lambda v: F.struct(typer(v).alias("ioc_type"),
                                                                 v.alias("value")))

    allv = F.concat(typed("urls", lambda v: F.lit("url")), typed("ip_addresses", X.ip_type),
                    typed("hashes", X.hash_type))
    return (batches.select(*key_cols, *keep, F.posexplode(allv).alias("pos", "_i"))
            .select(*key_cols, F.col("pos").cast("int").alias("pos"), "_i.ioc_type", "_i.value", *keep))


def message_iocs(current: DataFrame) -> DataFrame:
    """One row per collector-profile indicator occurrence in current messages."""
    return (current.select("channel", "message_id", "ts",
                           F.explode(X.typed_iocs_collect("text")).alias("_i"))
            .select("channel", "message_id", "ts", "_i.ioc_type", "_i.value"))


def _per_channel(current: DataFrame) -> DataFrame:
    per_msg = (message_iocs(current)
               .groupBy("ioc_type", "value", "channel", "message_id")
               .agg(F.min("ts").alias("ts"), F.count("*").alias("occ")))
    return (per_msg.groupBy("ioc_type", "value", "channel")
            .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                 F.count("*").alias("messages"), F.sum("occ").alias("occurrences")))


def ioc_sightings(current: DataFrame) -> DataFrame:
    """Per distinct indicator: first and last sighting, messages, channels and occurrences."""
    return (_per_channel(current).groupBy("ioc_type", "value")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.sum("messages").cast("long").alias("messages"),
                 F.count("*").cast("long").alias("channels"),
                 F.sum("occurrences").cast("long").alias("occurrences")))


def shared_iocs_between_channels(current: DataFrame, max_channels: int = 50) -> DataFrame:
    """Channel pairs sharing indicators carried by at most ``max_channels`` channels.

    Indicators above the limit are too common to signal a link and are ignored; this also
    bounds each indicator's pair expansion to max_channels * (max_channels - 1) / 2 rows.
    """
    per_chan = _per_channel(current).select("ioc_type", "value", "channel", "first_seen")
    counts = per_chan.groupBy("ioc_type", "value").agg(F.count("*").alias("n"))
    rare = per_chan.join(counts.where(F.col("n") <= max_channels), ["ioc_type", "value"],
                         "left_semi")
    a = rare.select("ioc_type", "value", F.col("channel").alias("channel_a"),
                    F.col("first_seen").alias("ta"))
    b = rare.select("ioc_type", "value", F.col("channel").alias("channel_b"),
                    F.col("first_seen").alias("tb"))
    pairs = a.join(b, ["ioc_type", "value"]).where(F.col("channel_a") < F.col("channel_b"))
    return (pairs.groupBy("channel_a", "channel_b")
            .agg(F.count("*").alias("shared"), F.min(F.least("ta", "tb")).alias("first_shared")))


def approx_distinct_iocs_per_channel(current: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact message counts and HyperLogLog sketch estimates of distinct indicators per channel."""
    msgs = current.groupBy("channel").agg(F.count("*").alias("messages"))
    est = (message_iocs(current)
           .select("channel", F.concat_ws("\u0001", "ioc_type", "value").alias("_k"))
           .groupBy("channel").agg(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("_k", F.lit(lg_k)))).alias("_e")))
    return msgs.join(est, "channel", "left").select(
        "channel", "messages", F.coalesce(F.col("_e"), F.lit(0)).cast("double").alias("distinct_iocs"))
