"""Extractors and text cleaning on hand-worked texts, and on stored messages against scanners."""

import scanners

from threatlens.functions import channels as CH
from threatlens.functions import iocs, text
from threatlens.sources.archive import current_messages
from threatlens.sources.tables import read_table


def extracted(df):
    return df.select(
        "text",
        iocs.url_origins("text").alias("origins"), iocs.full_urls("text").alias("full"),
        iocs.valid_ips("text").alias("valid"), iocs.ipv4_candidates("text").alias("cand"),
        iocs.hashes("text", "collect").alias("hc"), iocs.hashes("text", "analyze").alias("ha"),
        CH.mentions("text").alias("mentions"), text.clean_text("text").alias("clean"))


def test_extractors_match_scanners_on_archive(spark, folder):
    cur = current_messages(read_table(spark, folder, "chat_archive"))
    for r in extracted(cur.where("text is not null")).collect():
        want = scanners.everything(r["text"])
        assert {name: r[name] for name in want} == want
        assert sorted(r["ha"]) == sorted(r["hc"])


def test_extractor_edge_cases(spark):
    cases = [
        "(https://a.example:8080/x?y=1), http://b.example.",
        "(https://a.example:8080/x?y=1), http://b.example/p#f",
        "http://" + "a" * 20000,
        "hxxp://a.example HTTP://B.EXAMPLE www.c.example/x",
        "192.0.2.1 999.1.1.1 01.2.3.4 é1.2.3.4 1.2.3.4.5 v1.2.3.4",
        "2001:db8:0:0:0:0:0:1 2001:db8::1 2001:0db8:0000:0000:0000:0000:0000:0001",
        "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855 "
        "d41d8cd98f00b204e9800998ecf8427e d41d8cd98f00b204e9800998ecf8427ea "
        "da39a3ee5e6b4b0d3255bfef95601890afd80709 xd41d8cd98f00b204e9800998ecf8427e",
        "@abcd @abcde bob@example.com t.me/joinchat/Xy telegram.me/Alpha_Feed",
        "Zero-Day 42! see https://a.example/x\tend ",
        "Zero-Day 42! see https://a.example/x",
        "",
        "   ",
        None,
    ]
    df = spark.createDataFrame([(c,) for c in cases], "text string")
    rows = extracted(df).collect()
    by = {r["text"]: r for r in rows}
    assert by[cases[0]]["origins"] == ["https://a.example", "http://b.example."]
    assert by[cases[1]]["full"] == ["https://a.example:8080/x?y=1),", "http://b.example/p"]
    assert len(by[cases[2]]["origins"]) == 1 and len(by[cases[2]]["full"]) == 1
    assert by[cases[4]]["valid"] == ["192.0.2.1", "1.2.3.4"]
    assert by[cases[4]]["cand"][:3] == ["192.0.2.1", "999.1.1.1", "01.2.3.4"]
    assert by[cases[5]]["valid"] == ["2001:db8:0:0:0:0:0:1", "2001:0db8:0000:0000:0000:0000:0000:0001"]
    assert by[cases[6]]["ha"] == [
        "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855", "d41d8cd98f00b204e9800998ecf8427e",
        "da39a3ee5e6b4b0d3255bfef95601890afd80709"]
    assert by[None]["origins"] == by[None]["valid"] == by[None]["mentions"] == [] and by[None]["clean"] == ""
    assert by[cases[7]]["mentions"] == ["@Alpha_Feed", "@abcde", "@example", "@joinchat"]
    assert by[cases[8]]["clean"] == "zeroday 42 see \tend"
    assert by[cases[9]]["clean"] == "zeroday 42 see"


def test_channel_refs(spark):
    links = ["https://t.me/@alpha_news", "https://t.me/alpha_news", "https://t.me/alpha_news/12", "abc", "t.me/alpha_news",
             "  https://telegram.me/cyber_base_rs ", "@ghost_board404", "HEXWIRE_ALERTS",
             "https://t.me/joinchat/dd4d82fa9ed3", "t.me/joinchat/Ab-1) x", "@alpha", None]
    df = spark.createDataFrame([(x,) for x in links], "link string")
    got = {r["link"]: (r["h"], r["c"]) for r in df.select(
        "link", CH.normalize_handle("link").alias("h"), CH.clean_link("link").alias("c")).collect()}
    assert got["https://t.me/alpha_news"] == ("@alpha_news", "alpha_news")
    assert got["https://t.me/@alpha_news"][0] == "@alpha_news"
    assert got["https://t.me/alpha_news/12"] == (None, "alpha_news")
    assert got["abc"] == (None, None)
    assert got["t.me/alpha_news"] == (None, "alpha_news")
    assert got["  https://telegram.me/cyber_base_rs "][0] == "@cyber_base_rs"
    assert got["HEXWIRE_ALERTS"] == ("@HEXWIRE_ALERTS", "HEXWIRE_ALERTS")
    assert got["https://t.me/joinchat/dd4d82fa9ed3"] == ("@dd4d82fa9ed3", "https://t.me/joinchat/dd4d82fa9ed3")
    assert got["t.me/joinchat/Ab-1) x"] == (None, "https://t.me/joinchat/Ab-1")
    assert got["@alpha"] == ("@alpha", None)
    assert got[None] == (None, None)


def test_keyword_filter_substrings(spark):
    from threatlens.operators.messages import filter_keywords

    df = spark.createDataFrame([(1, "SHACK attack"), (2, "zeroday"), (3, "a zero-day"), (4, None),
                                (5, "nothing here")], "id int, text string")
    kept = filter_keywords(df, ["hack", "zero-day", "Zero-Day"], matched_col="m")
    got = {r["id"]: r["m"] for r in kept.collect()}
    assert got == {1: ["hack"], 3: ["zero-day"]}
    assert filter_keywords(df, []).count() == 0
