"""The channel mention graph: edges, breadth-first discovery, provenance, frontier, degrees.

Channel handles join to archive channels on their lower-cased name without '@'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions import channels as CH
from threatlens.operators import messages as M
from threatlens.sources.tables import CONFIG_ROWS_LIMIT, broadcast_if_small
from threatlens.session import keep


def normalize_channel_refs(links: DataFrame, link_col: str = "link") -> DataFrame:
    """Each configured link with its canonical '@handle', or null when rejected."""
    return links.withColumn("handle", CH.normalize_handle(link_col))


def clean_channel_links(links: DataFrame, link_col: str = "link") -> DataFrame:
    """Each configured link with its cleaned channel name or invite URL (or null)."""
    return links.select(link_col, CH.clean_link(link_col).alias("cleaned"))


def seed_keys(links: DataFrame, role: str | None = "initial") -> DataFrame:
    """Distinct join keys of the valid handles configured with ``role`` (all roles if None)."""
    df = links if role is None else links.where(F.col("role") == role)
    return (normalize_channel_refs(df).where(F.col("handle").isNotNull())
            .select(CH.handle_key("handle").alias("key")).distinct())


def archive_channels(current: DataFrame) -> DataFrame:
    """Distinct archive channels with their join key."""
    return current.select("channel").distinct().withColumn("key", CH.handle_key("channel"))


def select_channels(current: DataFrame, links: DataFrame) -> DataFrame:
    """Messages of the channels that the configured links resolve to; unknown handles add nothing."""
    keys = broadcast_if_small(seed_keys(links, role=None), CONFIG_ROWS_LIMIT)
    return current.join(keys, CH.handle_key(current["channel"]) == keys["key"], "left_semi")


def unresolved_channels(current: DataFrame, links: DataFrame) -> DataFrame:
    """Configured links that are invalid handles or match no archive channel, with the reason."""
    chans = archive_channels(current).select("key").distinct()
    norm = normalize_channel_refs(links).withColumn("key", CH.handle_key("handle"))
    matched = norm.join(chans.withColumn("_hit", F.lit(True)), "key", "left")
    return (matched.where(F.col("handle").isNull() | F.col("_hit").isNull())
            .groupBy("link")
            .agg(F.min("role").alias("role"),
                 F.when(F.max(F.col("handle").isNull().cast("int")) == 1, "invalid")
                 .otherwise("unknown").alias("reason")))


def passing_messages(current: DataFrame, keywords: Sequence[str] | DataFrame, n: int = 1000) -> DataFrame:
    """Messages the collector reads and keeps: each channel's newest ``n``, then non-empty text,
    then keyword hits."""
    newest = M.latest_per_channel(current, n).drop("rank")
    return M.filter_keywords(M.drop_empty_messages(newest), keywords)


def mention_edges(messages: DataFrame) -> DataFrame:
    """One edge per message and distinct handle it mentions: src, message_id, ts, dst, and the
    message's display name (``src_name``)."""
    return messages.select(
        F.col("channel").alias("src"), "message_id", "ts",
        M.channel_name().alias("src_name"),
        F.explode(CH.mentions("text")).alias("dst"))


def channel_mention_edges(current: DataFrame, keywords: Sequence[str] | DataFrame, n: int = 1000) -> DataFrame:
    return mention_edges(passing_messages(current, keywords, n))


def discover(current: DataFrame, links: DataFrame, keywords: Sequence[str] | DataFrame, depth: int = 2,
             n: int = 1000, edges: DataFrame | None = None) -> DataFrame:
    """Breadth-first discovery from the 'initial' links.

    Channels matching a seed handle have depth 0. Round k (while k < depth) visits, at depth k,
    every channel not yet visited that an edge from a depth k-1 channel points to, with parent
    the src of the greatest (ts, src, message_id) such edge; it stops early on an empty frontier.
    Each round is a join of the frontier with the edge table, which is persisted once; with ``edges``
    given, only the channels of ``current`` are read. Returns
    channel, depth, parent and parent_name (the display name of that edge's message).
    """
    chans = archive_channels(current)
    if edges is None:
        edges = channel_mention_edges(current, keywords, n)
    edges = edges.withColumn("dst_key", CH.handle_key("dst")).transform(keep)
    seeds = seed_keys(links, "initial")
    visited = (chans.join(seeds, "key", "left_semi")
               .select("channel", F.lit(0).alias("depth"),
                       F.lit(None).cast("string").alias("parent"),
                       F.lit(None).cast("string").alias("parent_name"))).transform(keep)
    frontier = visited.select("channel")
    for k in range(1, depth):
        step = (edges.join(frontier.withColumnRenamed("channel", "src"), "src", "left_semi")
                .join(chans.withColumnRenamed("key", "dst_key"), "dst_key")
                .join(visited.select("channel"), "channel", "left_anti"))
        best = (step.groupBy("channel")
                .agg(F.max_by(F.struct("src", "src_name"),
                              F.struct("ts", "src", "message_id")).alias("_p"))
                .select("channel", F.lit(k).alias("depth"), F.col("_p.src").alias("parent"),
                        F.col("_p.src_name").alias("parent_name"))).transform(keep)
        if best.isEmpty():
            break
        visited = visited.unionByName(best).transform(keep)
        frontier = best.select("channel")
    return visited


def discover_channels(current: DataFrame, links: DataFrame, keywords: Sequence[str] | DataFrame,
                      depths: Sequence[int] = (2, 4), n: int = 1000) -> DataFrame:
    """Discovery results for several depth limits: one run to the largest limit, since a
    smaller limit only cuts the later rounds."""
    full = discover(current, links, keywords, max(depths), n)
    parts = [full.where(F.col("depth") < d).select(F.lit(d).cast("int").alias("d"), "channel",
                                                    F.col("depth").cast("int").alias("depth"),
                                                    "parent")
             for d in depths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attach_channel_provenance(current: DataFrame, visited: DataFrame) -> DataFrame:
    """Each message of a visited channel tagged with its referring channel's display name."""
    return current.join(visited.select("channel", "parent_name"), "channel").select(
        "channel", "message_id", F.col("parent_name").alias("affiliated_channel"))


def channel_frontier(edges: DataFrame, links: DataFrame) -> DataFrame:
    """Discovered handles (lower-cased, without '@') not yet processed, with mention counts."""
    processed = seed_keys(links, "initial")
    return (edges.select(CH.handle_key("dst").alias("handle"))
            .groupBy("handle").agg(F.count("*").alias("mentions"))
            .join(broadcast_if_small(processed.withColumnRenamed("key", "handle"), CONFIG_ROWS_LIMIT),
                  "handle", "left_anti"))


def channel_mention_degrees(current: DataFrame) -> DataFrame:
    """In- and out-degree of archive channels in the mention graph of all current messages.

    Out-degree counts distinct mentioned handles (archive channels or not); in-degree counts
    distinct other channels mentioning the channel and in_mentions their messages. Self
    mentions count in neither.
    """
    chans = archive_channels(current)
    raw = (current.where(F.col("text").isNotNull())
           .select(F.col("channel").alias("src"), "message_id",
                   F.explode(CH.mentions("text")).alias("dst"))
           .select("src", "message_id", CH.handle_key("dst").alias("key"))
           .distinct()
           .withColumn("self", F.lower("src") == F.col("key"))).transform(keep)
    # Distinct counts run in two stages (distinct pairs, then counts), so a channel mentioned by
    # a large share of all messages is combined map-side instead of in one reducer.
    out = (raw.where(~F.col("self")).select("src", "key").distinct()
           .groupBy("src").agg(F.count("*").alias("out_degree")))
    mentioning = raw.where(~F.col("self")).join(chans, "key")
    in_msgs = mentioning.groupBy("channel").agg(F.count("*").alias("in_mentions"))
    in_deg = (mentioning.select("channel", "src").distinct()
              .groupBy("channel").agg(F.count("*").alias("in_degree")))
    inbound = in_deg.join(in_msgs, "channel")
    self_in = raw.where(F.col("self")).join(chans, "key").select("channel").distinct()
    touched = (out.select(F.col("src").alias("channel"))
               .unionByName(inbound.select("channel")).unionByName(self_in).distinct())
    touched = touched.join(chans.select("channel"), "channel", "left_semi")
    return (touched.join(out.withColumnRenamed("src", "channel"), "channel", "left")
            .join(inbound, "channel", "left")
            .select("channel",
                    F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
                    F.coalesce("in_mentions", F.lit(0)).cast("long").alias("in_mentions")))
