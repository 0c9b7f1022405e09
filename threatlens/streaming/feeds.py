"""Structured Streaming jobs over archive rows and collector rows as they land.

Sources are streaming DataFrames (any file or message-bus source). Each job checkpoints its
offsets and state to a caller-given location, so a stop and restart neither repeats nor loses
rows:

* stateless feeds (enriched messages, the STIX feed) use the file sink, whose commit log makes
  output exactly-once;
* stateful rollups keep one state entry per group in the state store and write each
  micro-batch's updated groups with their batch id; ``read_rollup`` keeps the newest version of
  each group, so a re-executed batch only rewrites identical rows.

"First arrival" means the earliest fetch: each micro-batch first keeps the earliest of its own
fetches of a message, and the state store (``dropDuplicates``) then drops messages of earlier
batches. That state is a message's key only, and lies on disk (``JOB_CONF``). So the result does not depend on how many files a trigger takes, as long as a later batch
brings no earlier fetch, as with an append-only landing area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatlens.functions import channels as CH
from threatlens.functions import dates, iocs, sentiment, text
from threatlens.operators import messages as M
from threatlens.operators import stix as S
from threatlens.sources.tables import CONFIG_ROWS_LIMIT, broadcast_if_small

KEY = ["channel", "message_id"]
CURSOR_BROADCAST_ROWS = 1_000_000


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Keep only the earliest fetch of each message (one state entry per message key)."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema)

    def earliest(batches):
        import pyarrow as pa

        def shrink(tables):
            table = pa.concat_tables(tables).sort_by([("fetched_at", "ascending")])
            places = table.select(["channel", "message_id"]).append_column("at", pa.array(range(len(table))))
            first = places.group_by(["channel", "message_id"], use_threads=False).aggregate([("at", "min")])
            return table.take(first["at_min"])

        held, fresh, rows = [], [], 0
        for batch in batches:
            fresh.append(pa.Table.from_batches([batch]))
            rows += len(batch)
            # New rows are merged when they are as many as those held, so each is sorted a few times only.
            if rows >= sum(map(len, held)):
                held, fresh, rows = [shrink(held + fresh)], [], 0
        if held or fresh:
            yield from shrink(held + fresh).to_batches()

    # A micro-batch's rows of one message meet in one partition, and only its messages are held.
    return stream.repartition(*KEY).mapInArrow(earliest, schema).dropDuplicates(KEY)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def enriched_message_stream(stream: DataFrame, keywords: Sequence[str],
                            lexicon_pairs: Sequence[tuple[str, float]]) -> DataFrame:
    """First arrivals with non-empty keyword-hit text, enriched in the collector profile.

    The lexicon is a bounded, already collected list, inlined as a map so the stream stays a
    narrow projection after the dedup.
    """
    kept = M.filter_keywords(M.drop_empty_messages(first_arrivals(stream)), keywords)
    projected = M.project_messages(kept)
    scored = sentiment.add_scores(projected, "message", sentiment.lexicon_lookup(sorted(lexicon_pairs)), "sentiment")
    return scored.select(
        "channel", "message_id", "sender_id", "date", "message", "channel_name",
        iocs.url_origins("message").alias("urls"), iocs.valid_ips("message").alias("ips"),
        iocs.hashes("message", "collect").alias("hashes"),
        F.col("sentiment.compound").alias("compound"))


def start_file_sink(df: DataFrame, path: str, checkpoint: str, max_records: int = 1000,
                    available_now: bool = True, processing_time: str | None = None,
                    fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to files of at most ``max_records`` rows, exactly once."""
    writer = (df.writeStream.format(fmt).option("path", path)
              .option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", max_records).outputMode("append"))
    return _trigger(writer, available_now, processing_time).start()


def stix_feed_stream(stream: DataFrame, watched_keys: DataFrame, cursor: DataFrame,
                     name_prefix: str = "Chat Threat Intel", confidence: int = 75,
                     as_of: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """First arrivals of watched channels newer than their cursor, as one bundle per message.

    ``watched_keys`` holds the lower-cased handles (``key``) of watched channels; ``cursor`` holds
    (channel, last_ts). Both are small static tables joined to the stream.
    """
    keys = broadcast_if_small(watched_keys, CONFIG_ROWS_LIMIT)
    # All fetches of a message are in one channel, so only watched channels need state.
    watched = first_arrivals(stream.join(keys, CH.handle_key(stream["channel"]) == keys["key"], "left_semi"))
    # The cursor holds one row per channel; it is broadcast only while its row count is small.
    cur = broadcast_if_small(cursor.select("channel", "last_ts"), CURSOR_BROADCAST_ROWS)
    new = (watched.join(cur, "channel", "left")
           .where(F.col("last_ts").isNull() | (F.col("ts") > F.col("last_ts"))))
    ind = S.stix_message_indicators(new, name_prefix, confidence, keep=("ts",))
    with_json = S.message_indicator_json(ind, as_of)
    identity = F.to_json(F.struct(
        F.lit("identity").alias("type"), F.lit("2.1").alias("spec_version"),
        F.lit(S.IDENTITY_ID).alias("id"), F.lit(as_of).alias("created"),
        F.lit(as_of).alias("modified"), F.lit(name_prefix).alias("name"),
        F.lit("organization").alias("identity_class")))
    bundle_id = F.concat(F.lit("bundle--"), F.regexp_replace(
        F.get_json_object("json", "$.id"), "^indicator--", ""))
    bundle = F.concat(F.lit('{"type":"bundle","id":"'), bundle_id, F.lit('","objects":['),
                      identity, F.lit(","), F.col("json"), F.lit("]}"))
    return with_json.withColumn("bundle", bundle).drop("json")


def start_rollup(agg: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode, appending each micro-batch's updated groups
    tagged with its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, available_now, processing_time).start()


def read_rollup(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The newest version of each group written by ``start_rollup``."""
    df = spark.read.parquet(path)
    others = [c for c in df.columns if c not in keys and c != "_batch"]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*others), "_batch").alias("_v"))
            .select(*keys, "_v.*"))


def new_channel_rollup(stream: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per mentioned handle: the earliest mentioning row by (fetched_at, channel, message_id)."""
    kept = M.filter_keywords(M.drop_empty_messages(stream), keywords)
    handles = kept.select("fetched_at", "channel", "message_id",
                          F.explode(CH.mentions("text")).alias("handle"))
    return handles.groupBy("handle").agg(
        F.min(F.struct("fetched_at", "channel", "message_id")).alias("first"))


def finish_new_channels(rolled: DataFrame) -> DataFrame:
    return rolled.select("handle", F.col("first.channel").alias("first_channel"),
                         F.col("first.message_id").alias("first_message_id"),
                         F.col("first.fetched_at").alias("first_seen"))


def daily_activity_rollup(stream: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per (posting day, channel): messages and keyword messages of first arrivals. Late rows
    update the day they were posted; state is one entry per (day, channel)."""
    fresh = first_arrivals(stream)
    kws = sorted({k.lower() for k in keywords})
    hit = text.has_keyword("text", kws)
    return fresh.groupBy(F.to_date("ts").alias("day"), "channel").agg(
        F.count("*").alias("messages"), F.count_if(hit).alias("keyword_messages"))


def finish_daily_activity(rolled: DataFrame) -> DataFrame:
    return rolled.groupBy("day").agg(F.sum("messages").cast("long").alias("messages"),
                                     F.sum("keyword_messages").cast("long").alias("keyword_messages"),
                                     F.count("*").cast("long").alias("channels"))


def ioc_first_seen_rollup(stream: DataFrame) -> DataFrame:
    """Per indicator: the carrying message with least (ts, channel, message_id) and the least
    fetch time; a late message with an earlier ts replaces the answer."""
    fresh = first_arrivals(stream)
    ex = fresh.select("ts", "channel", "message_id", "fetched_at",
                      F.explode(iocs.typed_iocs_collect("text")).alias("_i"))
    return ex.groupBy(F.col("_i.ioc_type").alias("ioc_type"), F.col("_i.value").alias("value")).agg(
        F.min(F.struct("ts", "channel", "message_id")).alias("first"),
        F.min("fetched_at").alias("first_arrival"))


def finish_ioc_first_seen(rolled: DataFrame) -> DataFrame:
    return rolled.select("ioc_type", "value", F.col("first.ts").alias("first_ts"),
                         F.col("first.channel").alias("first_channel"),
                         F.col("first.message_id").alias("first_message_id"), "first_arrival")


def collection_totals_rollup(stream: DataFrame) -> DataFrame:
    """Per channel name (null included): the additive parts of the collection report."""
    comp = dates.parse_double("compound_sentiment")
    ts = dates.parse_collector_date("date")
    return stream.groupBy("channel_name").agg(
        F.count("*").alias("total_messages"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
        F.count_if(comp <= -0.5).alias("high"),
        F.count_if((comp > -0.5) & (comp < -0.2)).alias("medium"),
        F.count_if(comp >= -0.2).alias("low"),
        F.sum(iocs.count_list_pieces("urls")).alias("total_urls"),
        F.sum(iocs.count_list_pieces("ip_addresses")).alias("total_ips"),
        F.sum(iocs.count_list_pieces("hashes")).alias("total_hashes"))


def finish_collection_totals(rolled: DataFrame) -> DataFrame:
    return rolled.agg(
        F.sum("total_messages").cast("long").alias("total_messages"),
        F.count("channel_name").cast("long").alias("unique_channels"),
        F.date_format(F.min("first_ts"), dates.COLLECTOR_FORMAT).alias("date_start"),
        F.date_format(F.max("last_ts"), dates.COLLECTOR_FORMAT).alias("date_end"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("high", "medium", "low", "total_urls", "total_ips", "total_hashes")])
