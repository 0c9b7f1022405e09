"""Incremental tables: version merge equals recomputation; cursor pulls; UTF-8 repair."""

import datetime as dt

from pyspark.sql import functions as F

from threatlens.functions.text import drop_invalid_utf8
from threatlens.operators.incremental import messages_since_cursor
from threatlens.operators.messages import prepare_messages
from threatlens.sources import archive as AR
from threatlens.sources.tables import read_table


def rows(df):
    from compare import spark_rows

    return spark_rows(df)


def test_merge_equals_recompute(spark, folder):
    archive = read_table(spark, folder, "chat_archive")
    first = archive.where(F.xxhash64("channel", "message_id", "fetched_at") % 3 != 0)
    later = archive.where(F.xxhash64("channel", "message_id", "fetched_at") % 3 == 0)
    later = later.unionByName(first.limit(50))
    stored = AR.version_table(first)
    merged = AR.finish_version_table(AR.merge_versions(stored, later))
    assert rows(merged) == rows(AR.latest_message_versions(archive))


def test_cursor_pull_then_nothing(spark, folder):
    cur = AR.current_messages(read_table(spark, folder, "chat_archive")).persist()
    cursor = read_table(spark, folder, "channel_cursor")
    kept, advanced = messages_since_cursor(cur, cursor)
    assert kept.count() > 0
    again, _ = messages_since_cursor(cur, advanced)
    assert again.count() == 0
    adv = {r["channel"]: r["last_ts"] for r in advanced.collect()}
    assert len(adv) == advanced.count()
    for r in cursor.collect():
        assert r["channel"] in adv
        if r["last_ts"] is not None:
            assert adv[r["channel"]] >= r["last_ts"]


def test_message_exactly_at_cursor_is_dropped(spark):
    t = dt.datetime(2024, 1, 1, 10)
    schema = ("channel string, channel_id long, channel_title string, message_id long, "
              "sender_id long, ts timestamp, text string")
    cur = spark.createDataFrame([("a", 1, None, 1, 0, t, "x"), ("a", 1, None, 2, 0, t + dt.timedelta(seconds=1), "y"),
                                 ("b", 2, None, 1, 0, t, "z")], schema)
    cursor = spark.createDataFrame([("a", t)], "channel string, last_ts timestamp")
    kept, advanced = messages_since_cursor(cur, cursor)
    assert sorted((r["channel"], r["message_id"]) for r in kept.collect()) == [("a", 2), ("b", 1)]
    assert {r["channel"]: r["last_ts"] for r in advanced.collect()} == {"a": t + dt.timedelta(seconds=1), "b": t}


def test_prepared_from_the_raw_message(spark):
    """A broken byte, made up for the test, ends the address that it follows."""
    raw = F.concat(F.lit("http://a.example/x"), F.unhex(F.lit("FF")).cast("string"), F.lit("y"))
    batch = spark.range(1).select(F.lit("f").alias("batch_file"), F.lit(1).alias("row_no"), F.lit("2024-01-01 00:00:00").alias("date"), raw.alias("message"))
    row = prepare_messages(batch, spark.createDataFrame([("bad", -2.5)], "term string, valence double")).select("urls").first()
    assert row.urls == ["http://a.example/x"]


def test_invalid_utf8_removed(spark):
    df = spark.createDataFrame([("61FF62",), ("C3A9",), (None,)], "h string").select(
        F.unhex("h").cast("string").alias("s"))
    got = [r[0] for r in df.select(drop_invalid_utf8("s")).collect()]
    assert got == ["ab", "é", None]
