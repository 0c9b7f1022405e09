"""Keywords joined as a table against plain substring tests."""

import random

from pyspark.sql import functions as F

from threatlens.operators import aggregates as A
from threatlens.operators.keywords import keyword_hits
from threatlens.operators.messages import filter_keywords
from threatlens.sources import tables
from threatlens.sources.archive import current_messages

KEY = ["channel", "message_id"]


def test_hits_equal_a_plain_scan(spark):
    pick = random.Random(8)
    texts = ["".join(pick.choices("abAB é😀\n", k=pick.randrange(0, 60))) for _ in range(300)] + [None, "", "abcdefgh" * 3000]
    keywords = list({"".join(pick.choices("abAB é😀", k=pick.randrange(1, 10))) for _ in range(200)}) + ["", None, "ABCDEFGHabcdefgh", "a.b", "hgf"]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "message_id long, text string, run string")
    found = keyword_hits(rows, spark.createDataFrame([(k,) for k in keywords], "keyword string"), ["message_id"])
    want = {(i, k.lower()) for i, t in enumerate(texts) for k in keywords if t is not None and k is not None and k.lower() in t.lower()}
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert keyword_hits(rows, spark.createDataFrame([], "keyword string"), ["message_id"]).count() == 0


def test_list_and_table_agree(spark, folder, monkeypatch):
    current = current_messages(tables.read_table(spark, folder, "chat_archive"))
    stored = tables.read_table(spark, folder, "watch_keywords")
    listed = tables.watch_list(stored)
    monkeypatch.setattr(tables, "INLINE_KEYWORDS", 3)
    table = tables.watch_list(stored)
    assert isinstance(listed, list) and not isinstance(table, list)
    a, b = (filter_keywords(current, k, matched_col="hits").select(*KEY, "hits").collect() for k in (listed, table))
    assert sorted(a) == sorted(b) and sorted(filter_keywords(current, table).select(*KEY).collect()) == sorted(r[:2] for r in a)
    a, b = (A.keyword_hit_counts(current, k, stored).collect() for k in (listed, table))
    assert sorted(a, key=str) == sorted(b, key=str)


def test_two_hundred_thousand_keywords(spark):
    """Made-up addresses, which all begin alike."""
    keywords = spark.range(200_000).select(F.concat(F.lit("https://host"), "id", F.lit(".example/")).alias("keyword"))
    rows = [("a", i, f"see HTTPS://HOST{i * 7}.example/x") for i in range(50)] + [("a", 99, "https://host.example/")]
    kept = filter_keywords(spark.createDataFrame(rows, "channel string, message_id long, text string"), tables.watch_list(keywords), matched_col="m")
    assert {r.message_id: r.m for r in kept.collect()} == {i: [f"https://host{i * 7}.example/"] for i in range(50)}
