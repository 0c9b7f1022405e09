"""Streaming jobs: a run stopped and restarted from its checkpoint equals the batch result."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from threatlens.functions import sentiment as SN
from threatlens.operators import messages as M
from threatlens.sources.archive import current_messages
from threatlens.sources.tables import read_table
from threatlens.streaming import feeds

SCHEMA = ("channel string, channel_id long, channel_title string, message_id long, sender_id long, "
          "ts timestamp, text string, fetched_at timestamp, edit_ts timestamp")


def archive_rows():
    """Made-up messages: a re-fetch with edited text, an exact repeat, a late arrival, nulls."""
    t = dt.datetime(2024, 3, 1, 12, 0, 0)
    m = dt.timedelta(minutes=1)
    return [
        ("alpha_feed", -1, "Alpha", 1, 5, t, "threat via @beta_feed 192.0.2.1", t + m, None),
        ("alpha_feed", -1, "Alpha", 1, 5, t, "threat via @beta_feed 192.0.2.1", t + m, None),
        ("beta_feed", -2, None, 1, None, t + m, "hack t.me/gamma_feed", t + 2 * m, None),
        ("alpha_feed", -1, "Alpha", 2, 0, t + 2 * m, None, t + 3 * m, None),
        ("alpha_feed", -1, "Alpha", 1, 5, t, "edited text", t + 10 * m, t + 9 * m),
        ("beta_feed", -2, None, 2, 7, t - dt.timedelta(days=30), "old threat 192.0.2.1 @beta_feed",
         t + 20 * m, None),
        ("gamma_feed", -3, "Gamma", 1, 8, t + 3 * m, "", t + 21 * m, None),
        ("gamma_feed", -3, "Gamma", 2, 8, t + 4 * m, "SHACK @alpha_feed", t + 22 * m, None),
    ]


def land(spark, rows, root, start):
    for k, r in enumerate(rows):
        path = os.path.join(root, f"arrival-{start + k:04d}")
        spark.createDataFrame([r], SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.utime(os.path.join(path, name), (1_700_000_000 + start + k,) * 2)


def two_legs(spark, rows, start_query):
    root = tempfile.mkdtemp(prefix="tl-stream-")
    landing, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    half = len(rows) // 2
    for lo, hi in ((0, half), (half, len(rows))):
        land(spark, rows[lo:hi], landing, lo)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*/*.parquet")
        start_query(stream, out, ckpt).awaitTermination()
    return out


def first_arrivals_batch(df):
    return (df.groupBy("channel", "message_id")
            .agg(F.min_by(F.struct(*df.columns), "fetched_at").alias("r")).select("r.*"))


def test_enriched_stream_equals_batch(spark):
    rows = archive_rows()
    pairs = [("threat", -2.0), ("hack", -2.0)]
    out = two_legs(spark, rows, lambda s, o, c: feeds.start_file_sink(
        feeds.enriched_message_stream(s, ["threat", "hack"], pairs), o, c, 1000))
    got = spark.read.parquet(out)
    batch = M.filter_keywords(M.drop_empty_messages(first_arrivals_batch(spark.createDataFrame(rows, SCHEMA))),
                              ["threat", "hack"])
    assert got.count() == batch.count() == 4
    texts = {(r["channel"], r["message_id"]): r["message"] for r in got.collect()}
    assert texts[("alpha_feed", 1)] == "threat via @beta_feed 192.0.2.1"
    assert {r["channel_name"] for r in got.collect()} == {"Alpha", "-2", "Gamma"}
    lex = spark.createDataFrame(pairs, "term string, valence double")
    want = {(r["channel"], r["message_id"]): r["sentiment"]["compound"]
            for r in SN.score_frame(batch, lex, ["channel", "message_id"], "text").collect()}
    assert {(r["channel"], r["message_id"]): r["compound"] for r in got.collect()} == want


def test_rollups_equal_batch(spark):
    rows = archive_rows()
    out = two_legs(spark, rows, lambda s, o, c: feeds.start_rollup(feeds.new_channel_rollup(s, ["threat", "hack"]), o, c))
    got = {r["handle"]: (r["first_channel"], r["first_message_id"])
           for r in feeds.finish_new_channels(feeds.read_rollup(spark, out, ["handle"])).collect()}
    assert got == {"@beta_feed": ("alpha_feed", 1), "@gamma_feed": ("beta_feed", 1), "@alpha_feed": ("gamma_feed", 2)}

    out = two_legs(spark, rows, lambda s, o, c: feeds.start_rollup(feeds.daily_activity_rollup(s, ["threat"]), o, c))
    got = {r["day"]: (r["messages"], r["keyword_messages"], r["channels"])
           for r in feeds.finish_daily_activity(feeds.read_rollup(spark, out, ["day", "channel"])).collect()}
    assert got == {dt.date(2024, 3, 1): (5, 1, 3), dt.date(2024, 1, 31): (1, 1, 1)}

    out = two_legs(spark, rows, lambda s, o, c: feeds.start_rollup(feeds.ioc_first_seen_rollup(s), o, c))
    got = {(r["ioc_type"], r["value"]): (r["first_channel"], r["first_message_id"])
           for r in feeds.finish_ioc_first_seen(feeds.read_rollup(spark, out, ["ioc_type", "value"])).collect()}
    assert got == {("ipv4", "192.0.2.1"): ("beta_feed", 2)}


def test_stix_feed_respects_cursor(spark):
    rows = archive_rows()
    watched = spark.createDataFrame([("alpha_feed",), ("beta_feed",)], "key string")
    cursor = spark.createDataFrame([("beta_feed", dt.datetime(2024, 3, 1, 12, 1, 0))],
                                   "channel string, last_ts timestamp")
    out = two_legs(spark, rows, lambda s, o, c: feeds.start_file_sink(
        feeds.stix_feed_stream(s, watched, cursor), o, c, 1000))
    got = sorted((r["channel"], r["message_id"]) for r in spark.read.parquet(out).collect())
    assert got == [("alpha_feed", 1), ("alpha_feed", 2)]


def test_collection_totals_equal_report(spark, folder):
    from threatlens.operators.reports import collection_report

    b = read_table(spark, folder, "scraped_batches")
    rows = [tuple(r) for r in b.collect()]
    root = tempfile.mkdtemp(prefix="tl-tot-")
    landing, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    for leg, part in enumerate((rows[: len(rows) // 2], rows[len(rows) // 2:])):
        spark.createDataFrame(part, b.schema).repartition(3).write.parquet(f"{landing}/leg{leg}")
        s = spark.readStream.schema(b.schema).option("maxFilesPerTrigger", 2).parquet(f"{landing}/*/*.parquet")
        feeds.start_rollup(feeds.collection_totals_rollup(s), out, ckpt).awaitTermination()
    got = feeds.finish_collection_totals(feeds.read_rollup(spark, out, ["channel_name"])).collect()
    assert got == collection_report(b).collect()


def test_first_arrival_is_the_earliest_fetch_for_any_trigger(spark, tmp_path):
    import datetime as dt

    from threatlens.streaming.feeds import first_arrivals

    start = dt.datetime(2024, 1, 1)
    rows = [("a", m, start + dt.timedelta(hours=h), f"text {m} at {h}") for h in range(4) for m in range(20)]
    schema = "channel string, message_id long, fetched_at timestamp, text string"
    landing = str(tmp_path / "landing")
    for row in reversed(range(4)):  # later fetches lie in files that come first by name
        part = [r for r in rows if r[2].hour == row]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
    out = str(tmp_path / "out")
    stream = spark.readStream.schema(schema).parquet(landing)
    query = (first_arrivals(stream).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ckpt"))
             .trigger(availableNow=True).start(out))
    query.awaitTermination()
    got = sorted(r["text"] for r in spark.read.parquet(out).collect())
    assert got == sorted(f"text {m} at 0" for m in range(20))
