"""Reports: the collector's summary, the analyser's console summary and nested threat report.

Each report is one row assembled from single-pass aggregates; one-row parts are combined by a
union and one global aggregate, so no join is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions import dates, iocs
from threatlens.operators import aggregates as A
from threatlens.operators import messages as M

THREAT_REPORT_SCHEMA = (
    "summary struct<total_messages:bigint,unique_channels:bigint,"
    "date_range:struct<start:string,end:string>,"
    "threat_levels:struct<high:bigint,medium:bigint,low:bigint>>, "
    "top_threats array<struct<message:string,channel:string,date:string,sentiment_score:double,"
    "urls:array<string>,ips:array<string>,hashes:array<string>>>, "
    "channel_statistics array<struct<channel_name:string,messages:bigint,compound_sentiment:double,"
    "urls:bigint,ip_addresses:bigint,hashes:bigint>>, "
    "ioc_summary struct<total_urls:bigint,total_ips:bigint,total_hashes:bigint>, "
    "generated_at string"
)


def combine_rows(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several frames of at most one row each.

    The frames are unioned by name and folded with one global aggregate, so no join is planned.
    A column missing from a frame is null there; each output column takes its frame's value.
    """
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols += [c for c in f.columns if c not in cols]
    return union.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def collection_report(batches: DataFrame) -> DataFrame:
    """The collector's final report over all rows; no row for empty input."""
    comp = dates.parse_double("compound_sentiment")
    ts = dates.parse_collector_date("date")
    return batches.agg(
        F.count("*").alias("total_messages"),
        F.count_distinct("channel_name").alias("unique_channels"),
        F.date_format(F.min(ts), dates.COLLECTOR_FORMAT).alias("date_start"),
        F.date_format(F.max(ts), dates.COLLECTOR_FORMAT).alias("date_end"),
        *A.level_counts(batches, comp, "collect"),
        *[F.coalesce(F.sum(iocs.count_list_pieces(c)), F.lit(0)).cast("long").alias(n)
          for c, n in (("urls", "total_urls"), ("ip_addresses", "total_ips"),
                       ("hashes", "total_hashes"))],
    ).where(F.col("total_messages") > 0)


def _analysis_totals(analysed: DataFrame) -> DataFrame:
    sized = analysed.withColumns(A.analyze_ioc_sizes(analysed))
    return sized.agg(
        F.count("*").alias("total_messages"),
        F.count_distinct("channel").alias("unique_channels"),
        F.coalesce(F.date_format(F.min("ts"), "yyyy-MM-dd"), F.lit("Unknown")).alias("date_start"),
        F.coalesce(F.date_format(F.max("ts"), "yyyy-MM-dd"), F.lit("Unknown")).alias("date_end"),
        *A.level_counts(analysed, F.col("compound"), "analyze"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n)
          for c, n in (("n_urls", "total_urls"), ("n_ips", "total_ips"),
                       ("n_hashes", "total_hashes"))],
    )


def threat_analysis(batches: DataFrame) -> DataFrame:
    """The analyser's one-row summary, with the ten busiest channels as a map."""
    return threat_analysis_of(M.analysed_rows(batches))


def threat_analysis_of(analysed: DataFrame) -> DataFrame:
    """``threat_analysis`` over already analysed rows (ts, channel, compound, message)."""
    totals = _analysis_totals(analysed)
    top = A.top_channels(analysed).agg(F.map_from_entries(F.collect_list(
        F.struct("channel_name", "messages"))).alias("top_channels"))
    return combine_rows(totals, top).select(
        "total_messages", "unique_channels", "date_start", "date_end", "high", "medium", "low",
        "top_channels", "total_urls", "total_ips", "total_hashes")


def threat_report(batches: DataFrame, as_of: str) -> DataFrame:
    """The analyser's nested threat report; no row when there are no analysed rows."""
    return threat_report_of(M.analysed_rows(batches), as_of)


def threat_report_of(analysed: DataFrame, as_of: str) -> DataFrame:
    """``threat_report`` over already analysed rows (batch_file, row_no, ts, channel, compound,
    message)."""
    totals = _analysis_totals(analysed)
    threats = A.top_threats(analysed).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "message", "channel", "date", "sentiment_score",
                                             "urls", "ips", "hashes"))),
        lambda r: F.struct(r["message"].alias("message"), r["channel"].alias("channel"),
                           r["date"].alias("date"), r["sentiment_score"].alias("sentiment_score"),
                           r["urls"].alias("urls"), r["ips"].alias("ips"),
                           r["hashes"].alias("hashes"))).alias("top_threats"))
    stats = A.channel_statistics(analysed).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "channel_name", "messages", "compound_sentiment",
                                             "urls", "ip_addresses", "hashes"))),
        lambda r: F.struct(r["channel_name"].alias("channel_name"), r["messages"].alias("messages"),
                           r["compound_sentiment"].alias("compound_sentiment"),
                           r["urls"].alias("urls"), r["ip_addresses"].alias("ip_addresses"),
                           r["hashes"].alias("hashes"))).alias("channel_statistics"))
    joined = combine_rows(totals, threats, stats).where(F.col("total_messages") > 0)
    return joined.select(
        F.struct("total_messages", "unique_channels",
                 F.struct(F.col("date_start").alias("start"), F.col("date_end").alias("end")).alias("date_range"),
                 F.struct("high", "medium", "low").alias("threat_levels")).alias("summary"),
        "top_threats", "channel_statistics",
        F.struct("total_urls", "total_ips", "total_hashes").alias("ioc_summary"),
        F.lit(as_of).alias("generated_at"),
    )
