"""Lexicon sentiment: hand-checked scores, both lexicon paths agree, profiles and levels."""

from pyspark.sql import functions as F

from threatlens.functions import sentiment as S
from threatlens.operators import messages as M
from threatlens.sources.archive import current_messages
from threatlens.sources.tables import read_table


def lexicon(spark, pairs):
    return spark.createDataFrame(pairs, "term string, valence double")


def scores(spark, texts, lex):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    return {r["id"]: r["sentiment"] for r in S.score_frame(df, lex, ["id"], "t").collect()}


def test_hand_checked(spark):
    lex = lexicon(spark, [("threat", -2.0), ("great", 2.3), ("bad", -2.5)])
    got = scores(spark, ["new threat seen", None, "this is great stuff", "", "not bad", "very bad"], lex)
    assert got[0]["compound"] == -0.4588
    assert tuple(got[1]) == (0.0, 0.0, 0.0, 0.0)
    assert got[2]["compound"] == 0.5106 and got[2]["pos"] == 0.524 and got[2]["neu"] == 0.476
    assert tuple(got[3]) == (0.0, 0.0, 0.0, 0.0)
    assert got[4]["compound"] > 0
    assert got[5]["compound"] < -0.5812


def test_phrases(spark):
    """Sums of valences worked out by hand; compound is the sum over the root of its square plus 15."""
    lex = lexicon(spark, [("bad", -2.5), ("great", 3.0), ("kind", 2.4), ("death", -2.9), ("bomb", -2.2), ("more", 1.0)])
    cases = {
        "it was never so great": (3.0 + 0.293) * 1.5 * 1.25,  # "so" is a booster, and counts again for the word before "never"
        "never was this great": (3.0 * 1.25),
        "the least great plan": 3.0 * -0.74,
        "at least great plan": 3.0,
        "a kind of plan": 0.0,
        "they were kind people": 2.4,
        "more of it": 0.0,
        "this is the bomb": 3.0,
        "it gave the kiss of death": -1.5,
        "that is kind of bad": -2.5 - 0.293,
    }
    got = scores(spark, list(cases), lex)
    for i, (text, total) in enumerate(cases.items()):
        assert abs(got[i]["compound"] - total / (total * total + 15) ** 0.5) < 1e-4, text


def test_parts_add_up_to_the_score(spark, folder):
    from threatlens.plans.archive import explain_threat_scores

    lex = lexicon(spark, [("attack", -2.0), ("good", 1.9)])
    df = spark.createDataFrame([(1, "Not a very bad attack, but a good day!! ATTACK")], "id int, t string")
    row = S.score_frame(df, lex, ["id"], "t", parts_col="parts").first()
    parts = [(p.position, p.word, p.valence, p.modifiers) for p in row.parts]
    assert parts == [(3, "attack", -2.0, ["not", "very", "but"]), (5, "good", 1.9, ["but"]), (7, "ATTACK", -2.0, ["but"]), (None, "!!", None, [])]
    total = sum(p.value for p in row.parts)
    assert abs(row.sentiment.compound - total / (total * total + 15) ** 0.5) < 1e-4
    shares = {}
    for r in explain_threat_scores(spark, folder).collect():
        assert r["compound"] <= -0.5
        shares[r["channel"], r["message_id"]] = shares.get((r["channel"], r["message_id"]), 0) + r["share"]
    assert shares and all(abs(s - 1) < 1e-9 for s in shares.values())


def test_map_and_join_paths_agree(spark, folder):
    terms = read_table(spark, folder, "sentiment_terms")
    lex = M.merge_lexicon(terms).select("term", "valence")
    cur = current_messages(read_table(spark, folder, "chat_archive")).select("channel", "message_id", "text")
    a = {(r[0], r[1]): r[2] for r in S.score_frame(cur, lex, ["channel", "message_id"], "text").select(
        "channel", "message_id", "sentiment").collect()}
    old = S.MAP_LOOKUP_LIMIT
    S.MAP_LOOKUP_LIMIT = 0
    try:
        b = {(r[0], r[1]): r[2] for r in S.score_frame(cur, lex, ["channel", "message_id"], "text").select(
            "channel", "message_id", "sentiment").collect()}
    finally:
        S.MAP_LOOKUP_LIMIT = old
    assert a == b


def test_levels_and_confidence(spark):
    df = spark.createDataFrame([(-0.5,), (-0.2,), (-0.1999,), (None,)], "c double")
    rows = df.select(S.threat_level("c", "analyze").alias("a"), S.threat_level("c", "collect").alias("k"),
                     S.confidence("c").alias("f")).collect()
    assert [r["a"] for r in rows] == ["High", "Medium", "Low", None]
    assert [r["k"] for r in rows] == ["High", "Low", "Low", None]
    assert [r["f"] for r in rows] == [85, 65, 45, 45]


def test_merge_lexicon_domain_wins(spark):
    terms = spark.createDataFrame([("hack", -1.0, "base"), ("hack", -2.0, "domain"), ("good", 1.9, "base"),
                                   ("secure", 3.0, "domain")], "term string, valence double, layer string")
    got = {r["term"]: (r["valence"], r["layer"]) for r in M.merge_lexicon(terms).collect()}
    assert got == {"hack": (-2.0, "domain"), "good": (1.9, "base"), "secure": (3.0, "domain")}


def test_custom_scorer(spark):
    import pandas as pd

    from threatlens.functions.custom_scorer import score_with

    def length_scorer(texts):
        n = texts.str.len()
        return pd.DataFrame({"neg": 0.0, "neu": 1.0, "pos": 0.0, "compound": (n / (n + 100)).round(4)})

    df = spark.createDataFrame([(1, "abcd"), (2, None), (3, "")], "id int, text string")
    got = {r["id"]: (r["neg"], r["neu"], r["pos"], r["compound"]) for r in score_with(df, length_scorer).collect()}
    assert got == {1: (0.0, 1.0, 0.0, round(4 / 104, 4)), 2: (0.0, 0.0, 0.0, 0.0), 3: (0.0, 1.0, 0.0, 0.0)}


def test_lookup_of_a_small_lexicon(spark):
    words = spark.createDataFrame([("bad",), ("good",), ("door",)], "word string")
    for pairs in ([("bad", -2.5), ("good", 1.9)], []):
        lookup = S.lexicon_lookup(pairs)
        found = words.select("word", lookup(F.lit(0), F.col("word")).alias("valence")).collect()
        assert {r.word: r.valence for r in found} == {"bad": None, "good": None, "door": None} | dict(pairs)
