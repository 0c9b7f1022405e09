"""Corpus aggregates over collector rows: summaries, levels, totals, rankings and timelines.

Every aggregate is a single ``agg`` (partial then final) or a grouped one; top-k lists use a
total order so that results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threatlens.functions import dates, iocs, sentiment
from threatlens.operators import messages as M
from threatlens.operators.keywords import keyword_hits


def _stored_compound(df: DataFrame) -> F.Column:
    return dates.parse_double("compound_sentiment")


def corpus_summary_collect(batches: DataFrame) -> DataFrame:
    ts = dates.parse_collector_date("date")
    return batches.agg(
        F.count("*").alias("total_messages"),
        F.count_distinct("channel_name").alias("unique_channels"),
        F.date_format(F.min(ts), dates.COLLECTOR_FORMAT).alias("date_start"),
        F.date_format(F.max(ts), dates.COLLECTOR_FORMAT).alias("date_end"),
    )


def corpus_summary_analyze(analysed: DataFrame) -> DataFrame:
    """Summary of analysed rows: days written yyyy-MM-dd, or 'Unknown' with no rows."""
    return analysed.agg(
        F.count("*").alias("total_messages"),
        F.count_distinct("channel").alias("unique_channels"),
        F.coalesce(F.date_format(F.min("ts"), "yyyy-MM-dd"), F.lit("Unknown")).alias("date_start"),
        F.coalesce(F.date_format(F.max("ts"), "yyyy-MM-dd"), F.lit("Unknown")).alias("date_end"),
    )


def corpus_summary(batches: DataFrame) -> DataFrame:
    c = corpus_summary_collect(batches).select(F.lit("collect").alias("profile"), "*")
    a = corpus_summary_analyze(M.analysed_rows(batches)).select(F.lit("analyze").alias("profile"), "*")
    return c.unionByName(a)


def level_counts(df: DataFrame, compound: F.Column, profile: str) -> list[F.Column]:
    level = sentiment.threat_level(compound, profile)
    return [F.count_if(level == name).alias(name.lower()) for name in ("High", "Medium", "Low")]


def threat_level_counts(batches: DataFrame) -> DataFrame:
    comp = _stored_compound(batches)
    parts = [batches.agg(*level_counts(batches, comp, p)).select(F.lit(p).alias("profile"), "*")
             for p in ("collect", "analyze")]
    return parts[0].unionByName(parts[1])


def ioc_totals_collect(batches: DataFrame) -> DataFrame:
    return batches.agg(*[F.coalesce(F.sum(iocs.count_list_pieces(c)), F.lit(0)).cast("long").alias(n)
                         for c, n in (("urls", "total_urls"), ("ip_addresses", "total_ips"),
                                      ("hashes", "total_hashes"))])


def analyze_ioc_sizes(df: DataFrame, text_col: str = "message") -> dict[str, F.Column]:
    return {
        "n_urls": F.size(iocs.full_urls(text_col)),
        "n_ips": F.size(iocs.ipv4_candidates(text_col)),
        "n_hashes": F.size(iocs.hashes(text_col, "analyze")),
    }


def ioc_totals_analyze(analysed: DataFrame) -> DataFrame:
    sized = analysed.withColumns(analyze_ioc_sizes(analysed))
    return sized.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n)
                       for c, n in (("n_urls", "total_urls"), ("n_ips", "total_ips"),
                                    ("n_hashes", "total_hashes"))])


def ioc_totals(batches: DataFrame) -> DataFrame:
    c = ioc_totals_collect(batches).select(F.lit("collect").alias("profile"), "*")
    a = ioc_totals_analyze(M.analysed_rows(batches)).select(F.lit("analyze").alias("profile"), "*")
    return c.unionByName(a)


def top_channels(analysed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` channels with the most analysed rows, ties by name, ranked from 1."""
    counts = (analysed.where(F.col("channel").isNotNull())
              .groupBy("channel").agg(F.count("*").alias("messages")))
    top = counts.orderBy(F.col("messages").desc(), F.col("channel").asc()).limit(k)
    w = Window.orderBy(F.col("messages").desc(), F.col("channel").asc())
    return top.select(F.col("channel").alias("channel_name"), "messages",
                      F.row_number().over(w).cast("int").alias("rank"))


def channel_statistics(analysed: DataFrame, k: int = 10) -> DataFrame:
    """Per channel of the top ``k``: rows, mean stored compound and analyser indicator counts."""
    sized = analysed.where(F.col("channel").isNotNull()).withColumns(analyze_ioc_sizes(analysed))
    stats = sized.groupBy("channel").agg(
        F.count("*").alias("messages"), F.avg("compound").alias("compound_sentiment"),
        F.sum("n_urls").cast("long").alias("urls"), F.sum("n_ips").cast("long").alias("ip_addresses"),
        F.sum("n_hashes").cast("long").alias("hashes"))
    top = stats.orderBy(F.col("messages").desc(), F.col("channel").asc()).limit(k)
    w = Window.orderBy(F.col("messages").desc(), F.col("channel").asc())
    return top.select(F.col("channel").alias("channel_name"), "messages", "compound_sentiment",
                      "urls", "ip_addresses", "hashes",
                      F.row_number().over(w).cast("int").alias("rank"))


def top_threats(analysed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most negative High rows (ties by batch_file, row_no) with their indicators."""
    cand = analysed.where(F.col("compound") <= -0.5)
    order = [F.col("compound").asc(), F.col("batch_file").asc(), F.col("row_no").asc()]
    top = cand.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "batch_file", "row_no",
        F.substring("message", 1, 500).alias("message"),
        "channel",
        F.date_format("ts", dates.COLLECTOR_FORMAT).alias("date"),
        F.col("compound").alias("sentiment_score"),
        iocs.full_urls("message").alias("urls"),
        iocs.ipv4_candidates("message").alias("ips"),
        iocs.hashes("message", "analyze").alias("hashes"))


def daily_threat_timeline(analysed: DataFrame) -> DataFrame:
    return (analysed.groupBy(F.to_date("ts").alias("day"))
            .agg(F.avg("compound").alias("avg_compound")).orderBy("day"))


def daily_threat_levels(analysed: DataFrame) -> DataFrame:
    level = sentiment.threat_level(F.col("compound"), "analyze")
    return analysed.groupBy(F.to_date("ts").alias("day")).agg(
        F.count_if(level == "High").alias("high"), F.count_if(level == "Medium").alias("medium"),
        F.count_if(level == "Low").alias("low"), F.count_if(level.isNull()).alias("unscored"))


def channel_activity_span(batches: DataFrame) -> DataFrame:
    dated = M.parse_message_dates(batches).where(F.col("channel_name").isNotNull())
    return dated.groupBy("channel_name").agg(F.min("ts").alias("first_seen"),
                                              F.max("ts").alias("last_seen"),
                                              F.count("*").alias("messages"))


def approx_compound_quantiles(analysed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    scored = analysed.where(F.col("channel").isNotNull() & F.col("compound").isNotNull())
    q = F.percentile_approx("compound", [0.25, 0.5, 0.75], accuracy)
    return scored.groupBy("channel").agg(F.count("*").alias("scored"), q.alias("_q")).select(
        "channel", "scored", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"))


def keyword_hit_counts(current: DataFrame, keywords: list[str] | DataFrame, keyword_table: DataFrame) -> DataFrame:
    """Messages, channels and first hit per distinct lower-cased keyword (zeros when unused)."""
    from threatlens.functions import text as T

    if isinstance(keywords, DataFrame):
        hits = keyword_hits(current, keywords, ["channel", "message_id"]).join(current.select("channel", "message_id", "ts"), ["channel", "message_id"])
    else:
        hits = current.select("channel", "ts", F.explode(T.matched_keywords("text", T.keyword_array(keywords))).alias("keyword"))
    per_chan = hits.groupBy("keyword", "channel").agg(F.count("*").alias("m"), F.min("ts").alias("t"))
    per_kw = per_chan.groupBy("keyword").agg(F.sum("m").alias("messages"),
                                             F.count("*").alias("channels"),
                                             F.min("t").alias("first_hit"))
    kws = keyword_table.select(F.lower("keyword").alias("keyword")).where(
        F.col("keyword").isNotNull()).distinct()
    return kws.join(per_kw, "keyword", "left").select(
        "keyword", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("channels", F.lit(0)).cast("long").alias("channels"), "first_hit")


def channel_threat_overview(current: DataFrame, keywords: list[str] | DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per channel: keyword-hit messages, their analyser indicator counts and mean sentiment."""
    kept = M.filter_keywords(current.where(F.col("text").isNotNull()), keywords)
    scored = sentiment.score_frame(kept, lexicon, ["channel", "message_id"], "text")
    sized = scored.withColumns(analyze_ioc_sizes(scored, "text"))
    return sized.groupBy("channel").agg(
        F.count("*").alias("messages"), F.sum("n_urls").cast("long").alias("urls"),
        F.sum("n_ips").cast("long").alias("ips"), F.sum("n_hashes").cast("long").alias("hashes"),
        F.avg("sentiment.compound").alias("avg_compound"))


def channel_sentiment_trend(analysed: DataFrame) -> DataFrame:
    """Per channel and week (from Monday): messages, mean score, and the share of scores that mean a high threat.

    Messages without a score count in ``messages`` only; rows without a channel are left out.
    """
    scored = F.count("compound")
    return (analysed.where("channel is not null")
            .groupBy(F.col("channel").alias("channel_name"), F.to_date(F.date_trunc("week", "ts")).alias("week_start"))
            .agg(F.count("*").alias("messages"), F.avg("compound").alias("avg_compound"),
                 F.try_divide(F.count_if(F.col("compound") <= -0.5), scored).alias("high_share")))
