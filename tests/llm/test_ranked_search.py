"""Ranked search against scores worked out for every pair of query and document."""

import math
import random
import re

import pytest

from threatlens.llm import ranked_search
from threatlens.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def ranked(docs, items, best=20):
    split = [(i, terms(text)) for i, text in docs]
    split = [(i, words) for i, words in split if words]
    total, number = sum(len(words) for _, words in split), len(split)
    found = {}
    for item, text in items:
        asked = [(t, sum(t in words for _, words in split)) for t in terms(text)]
        weights = [(t, math.floor(1000 * math.log((2 * number + 2) / (2 * df + 1)))) for t, df in asked if df]
        scores = []
        for i, words in split:
            m = 75 + 25 * len(words) * number // total
            score = sum(w * (10**9 * words.count(t) // (1000 * words.count(t) + 12 * m)) for t, w in weights)
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        found[item] = [(rank, None if i == math.inf else i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return {item: rows for item, rows in found.items() if rows}


def answers(frame):
    found = {}
    for row in frame.orderBy("item_id", "rank").collect():
        found.setdefault(row.item_id, []).append((row["rank"], row.doc_id, row.score))
    return found


@pytest.mark.parametrize("at_once", [10_000, 3])
def test_ranks_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    pick = random.Random(5)
    words = [f"w{int(pick.paretovariate(0.6))}" for _ in range(3000)] + ["Ä1", "ä1", "x_y", "Z"]
    docs = [(i, " ".join(pick.choices(words, k=pick.randrange(0, 60)))) for i in range(900)]
    docs += [(900 + i, docs[7][1]) for i in range(70)] + [(2000, None), (2001, "..."), (None, docs[7][1]), (2002, "w1 " * 100_000)]
    items = [(i, " ".join(pick.choices(words, k=12))) for i in range(10)] + [(10, docs[7][1]), (11, None), (12, "?"), (13, "nowhere"), (None, "w1 W1 z")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    assert answers(ranked_search.search(table, asked)) == ranked(docs, items)


def test_stored_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    want = ranked([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert answers(ranked_search.search(docs, items)) == want


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs, items.limit(0)).collect() == []
    assert ranked_search.search(docs.limit(0), items).collect() == []
