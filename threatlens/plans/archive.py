"""Queries over the message archive: one function of (spark, folder) per query.

``folder`` holds the stored tables as ``<name>.parquet``. Every query first reduces the archive to
its current rows (the latest fetch of each message).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threatlens.functions import channels as CH
from threatlens.functions import iocs, text
from threatlens.operators import aggregates as A
from threatlens.operators import campaigns, changes
from threatlens.operators import graph as G
from threatlens.operators import indicators as I
from threatlens.operators import messages as M
from threatlens.operators import stix as S
from threatlens.operators.deliveries import merge_delivery, newest_delivered
from threatlens.operators.incremental import advance_cursor
from threatlens.sources import archive as AR
from threatlens.sources import files
from threatlens.sources.tables import read_table, watch_list
from threatlens.functions import sentiment
from threatlens.session import fresh_work_dir, keep

KEY = ["channel", "message_id"]


def current(spark: SparkSession, folder: str) -> DataFrame:
    return AR.current_messages(read_table(spark, folder, "chat_archive"))


def _keywords(spark: SparkSession, folder: str) -> list[str] | DataFrame:
    return watch_list(read_table(spark, folder, "watch_keywords"))


def _merged_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return M.merge_lexicon(read_table(spark, folder, "sentiment_terms")).select("term", "valence")


def _base_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return M.base_lexicon(read_table(spark, folder, "sentiment_terms"))


def merge_into_versions(spark: SparkSession, root: str, delivery: DataFrame) -> DataFrame:
    """Merge archive rows into the version table stored under ``root`` (made if absent) and read it."""
    table = AR.version_table(delivery)
    if files.has_snapshot(spark, root):
        table = AR.merge_versions(spark.read.parquet(files.latest_snapshot(spark, root)), delivery)
    return AR.finish_version_table(spark.read.schema(table.schema).parquet(files.write_snapshot(table, root)))


def latest_message_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the archive's versions up to its last quarter of fetches, then merge that quarter in."""
    archive = read_table(spark, folder, "chat_archive")
    last = F.lit(archive.select(F.to_date(F.date_trunc("quarter", F.max("fetched_at")))).first()[0]).cast("timestamp")
    root = fresh_work_dir(spark, "message-versions")
    merge_into_versions(spark, root, archive.where(F.col("fetched_at") < last))
    return merge_into_versions(spark, root, archive.where(F.col("fetched_at") >= last))


def apply_delivery(spark: SparkSession, root: str, delivery: DataFrame) -> dict[str, int]:
    """Merge archive rows into the messages and the cursor stored together under ``root``.

    A run starts from what the last complete run left (nothing, the first time) and leaves one row per
    message and one per channel; a run that breaks off leaves no trace. Applying a delivery again changes
    neither table. Gives the numbers of messages delivered, added, edited, unchanged and late.
    """
    if files.has_snapshot(spark, root):
        last = files.latest_snapshot(spark, root)
        stored, cursor = spark.read.parquet(f"{last}/messages"), spark.read.parquet(f"{last}/cursor")
    else:
        stored, cursor = delivery.select(*AR.ARCHIVE_COLUMNS).limit(0), delivery.select("channel", F.col("ts").alias("last_ts")).limit(0)
    counts = Observation()  # counted while the messages are written, so nothing is read twice
    outcomes = [F.count_if(F.col("outcome") == name).alias(name) for name in ("added", "edited", "unchanged")]
    merged = merge_delivery(stored, cursor, delivery).observe(counts, F.count("outcome").alias("delivered"), *outcomes, F.count_if("late").alias("late"))
    files.commit_tables({"messages": merged.drop("outcome", "late"), "cursor": newest_delivered(cursor, delivery)}, root)
    return counts.get


def sync_archive_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the archive quarter by quarter of fetch time to a new store, and report what each brought."""
    archive = read_table(spark, folder, "chat_archive")
    start = F.to_date(F.date_trunc("quarter", "fetched_at"))
    quarters = sorted(row[0] for row in archive.select(start).distinct().collect())  # four a year
    root, reports = fresh_work_dir(spark, "message-store"), []
    for quarter in quarters:
        first = F.lit(quarter)
        inside = (F.col("fetched_at") >= first.cast("timestamp")) & (F.col("fetched_at") < F.add_months(first, 3).cast("timestamp"))
        reports.append({"quarter_start": quarter, **apply_delivery(spark, root, archive.where(inside))})
    return spark.createDataFrame(reports, "quarter_start date, delivered long, added long, edited long, unchanged long, late long")


def drop_empty_messages(spark: SparkSession, folder: str) -> DataFrame:
    return M.drop_empty_messages(current(spark, folder)).select("channel", "message_id", "text")


def filter_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return M.filter_keywords(current(spark, folder), _keywords(spark, folder),
                             matched_col="matched").select("channel", "message_id", "matched")


def project_messages(spark: SparkSession, folder: str) -> DataFrame:
    return M.project_messages(current(spark, folder))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, folder).select(*KEY, text.clean_text("text").alias("clean_text"))


def extract_url_origins(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, folder).select(*KEY, iocs.url_origins("text").alias("urls"))


def extract_full_urls(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, folder).select(*KEY, iocs.full_urls("text").alias("urls"))


def extract_valid_ips(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, folder).select(*KEY, iocs.valid_ips("text").alias("ips"))


def extract_ip_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, folder).select(*KEY, iocs.ipv4_candidates("text").alias("ips"))


def extract_hashes(spark: SparkSession, folder: str) -> DataFrame:
    cur = current(spark, folder)
    parts = [cur.select(*KEY, F.lit(p).alias("profile"), iocs.hashes("text", p).alias("hashes"))
             for p in ("collect", "analyze")]
    return parts[0].unionByName(parts[1])


def extract_channel_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, folder).select(*KEY, CH.mentions("text").alias("handles"))


def enrich_messages(spark: SparkSession, folder: str) -> DataFrame:
    return M.enrich_messages(current(spark, folder), _merged_lexicon(spark, folder))


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment of every current message in both profiles (merged and base lexicon)."""
    cur = current(spark, folder).select(*KEY, "text")
    out = []
    for profile, lex in (("collect", _merged_lexicon(spark, folder)),
                         ("analyze", _base_lexicon(spark, folder))):
        scored = sentiment.score_frame(cur, lex, KEY, "text")
        out.append(scored.select(*KEY, F.lit(profile).alias("profile"), "sentiment.neg",
                                 "sentiment.neu", "sentiment.pos", "sentiment.compound"))
    return out[0].unionByName(out[1])


def explain_threat_scores(spark: SparkSession, folder: str) -> DataFrame:
    """What made each High message negative: one row per word (or marks of emphasis) that counts.

    ``value`` is the word's weight in the text after the ``modifiers`` before it, ``share`` its part of
    the message's score; a message's shares add up to 1, and words that speak against the level have
    negative ones. ``false_alarm`` marks messages that a single word makes High.
    """
    cur = current(spark, folder).select(*KEY, "text")
    scored = sentiment.score_frame(cur, _merged_lexicon(spark, folder), KEY, "text", parts_col="parts")
    # Stored first: Spark would otherwise work out the score once more inside the filter.
    kept = scored.select(*KEY, "sentiment", "parts").transform(keep)
    high = kept.where(sentiment.threat_level("sentiment.compound", "collect") == "High")
    total = F.aggregate("parts", F.lit(0.0), lambda sum_, part: sum_ + part["value"])
    negative = F.size(F.filter("parts", lambda part: (part["value"] < 0) & part["position"].isNotNull()))
    return (high.select(*KEY, F.col("sentiment.compound").alias("compound"), total.alias("total"), (negative == 1).alias("false_alarm"), F.explode("parts").alias("part"))
            .select(*KEY, "compound", "part.*", (F.col("part.value") / F.col("total")).alias("share"), "false_alarm"))


def length_ratio_scores(texts):
    """Example caller-supplied scorer: compound = characters / (characters + 100)."""
    import pandas as pd

    n = texts.str.len()
    return pd.DataFrame({"neg": 0.0, "neu": 1.0, "pos": 0.0, "compound": (n / (n + 100)).round(4)})


def score_with_custom_scorer(spark: SparkSession, folder: str) -> DataFrame:
    from threatlens.functions.custom_scorer import score_with

    return score_with(current(spark, folder), length_ratio_scores).select(
        *KEY, "neg", "neu", "pos", "compound")


def merge_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return M.merge_lexicon(read_table(spark, folder, "sentiment_terms"))


def pull_since_cursor(spark: SparkSession, folder: str, cursor_root: str) -> DataFrame:
    """Messages newer than the cursor kept under ``cursor_root``, which then moves on: a second pull
    gives nothing until new messages land."""
    from threatlens.operators.incremental import messages_since_cursor as since
    cursor = spark.read.parquet(files.latest_snapshot(spark, cursor_root))
    kept, _ = since(current(spark, folder), cursor)
    path = files.write_snapshot(kept, fresh_work_dir(spark, "pulled-messages"))
    pulled = spark.read.schema(kept.schema).parquet(path)
    files.write_snapshot(advance_cursor(cursor, pulled), cursor_root)
    return pulled


def messages_since_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """One pull from a new cursor location that starts from the stored table ``channel_cursor``."""
    root = fresh_work_dir(spark, "channel-cursor")
    files.write_snapshot(read_table(spark, folder, "channel_cursor"), root)
    return pull_since_cursor(spark, folder, root)


def keyword_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    kw_table = read_table(spark, folder, "watch_keywords")
    return A.keyword_hit_counts(current(spark, folder), watch_list(kw_table), kw_table)


def channel_threat_overview(spark: SparkSession, folder: str) -> DataFrame:
    return A.channel_threat_overview(current(spark, folder), _keywords(spark, folder),
                                     _base_lexicon(spark, folder))


def edit_drift(spark: SparkSession, folder: str) -> DataFrame:
    return changes.edit_drift(read_table(spark, folder, "message_snapshots"))


def channel_repost_flow(spark: SparkSession, folder: str) -> DataFrame:
    return changes.repost_flow(current(spark, folder))


def ioc_sightings(spark: SparkSession, folder: str) -> DataFrame:
    return I.ioc_sightings(current(spark, folder))


def trace_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns of connected messages; each campaign's members are written as a table."""
    found, members = campaigns.trace_campaigns(current(spark, folder))
    members.write.parquet(fresh_work_dir(spark, "campaign-members"))
    return found


def indicators_missed_by_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.missed_by_keywords(current(spark, folder), _keywords(spark, folder))


def recover_defanged_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.recover_defanged(current(spark, folder))


def shared_iocs_between_channels(spark: SparkSession, folder: str) -> DataFrame:
    return I.shared_iocs_between_channels(current(spark, folder), 50)


def approx_distinct_iocs_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    return I.approx_distinct_iocs_per_channel(current(spark, folder))


def stix_message_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return S.stix_message_indicators(current(spark, folder), "Chat Threat Intel")


# Channel graph ---------------------------------------------------------------------------

def select_channels(spark: SparkSession, folder: str) -> DataFrame:
    return G.select_channels(current(spark, folder), read_table(spark, folder, "initial_links")
                             ).select("channel", "message_id", "ts", "text")


def unresolved_channels(spark: SparkSession, folder: str) -> DataFrame:
    return G.unresolved_channels(current(spark, folder), read_table(spark, folder, "initial_links"))


def normalize_channel_refs(spark: SparkSession, folder: str) -> DataFrame:
    return G.normalize_channel_refs(read_table(spark, folder, "initial_links")).select(
        "link", "role", "handle")


def clean_channel_links(spark: SparkSession, folder: str) -> DataFrame:
    return G.clean_channel_links(read_table(spark, folder, "initial_links"))


def latest_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    return M.latest_per_channel(current(spark, folder), 10).select(
        "channel", "message_id", "ts", F.col("rank").cast("int").alias("rank"))


def channel_mention_edges(spark: SparkSession, folder: str) -> DataFrame:
    return G.channel_mention_edges(current(spark, folder), _keywords(spark, folder), 1000).select(
        "src", "message_id", "ts", "dst")


def discover_channels(spark: SparkSession, folder: str) -> DataFrame:
    return G.discover_channels(current(spark, folder), read_table(spark, folder, "initial_links"),
                               _keywords(spark, folder), (2, 4), 1000)


def attach_channel_provenance(spark: SparkSession, folder: str) -> DataFrame:
    archive, keywords = read_table(spark, folder, "chat_archive").select("channel", "message_id"), _keywords(spark, folder)
    edges = G.channel_mention_edges(current(spark, folder), keywords, 1000)
    visited = G.discover(archive, read_table(spark, folder, "initial_links"), keywords, 2, edges=edges)
    return G.attach_channel_provenance(archive.distinct(), visited)


def channel_frontier(spark: SparkSession, folder: str) -> DataFrame:
    edges = G.channel_mention_edges(current(spark, folder), _keywords(spark, folder), 1000)
    return G.channel_frontier(edges, read_table(spark, folder, "initial_links"))


def channel_mention_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.channel_mention_degrees(current(spark, folder))
