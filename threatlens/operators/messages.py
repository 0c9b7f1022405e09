"""Row-level message operators: filters, the collector record, enrichment and preparation.

All are narrow (no shuffle) except where a lexicon join is needed for large lexicons, so they
also run unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threatlens.functions import dates, iocs, sentiment, text
from threatlens.operators.keywords import keyword_hits

REQUIRED_BATCH_COLUMNS = ["message", "channel_name", "affiliated_channel", "date", "sender_id"]


def drop_empty_messages(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop rows whose text is null or empty; whitespace-only text stays."""
    return df.where(text.is_non_empty(text_col))


def filter_keywords(df: DataFrame, keywords: Sequence[str] | DataFrame, text_col: str = "text",
                    matched_col: str | None = None, keys: Sequence[str] = ("channel", "message_id")) -> DataFrame:
    """Keep rows whose lower-cased text contains any lower-cased keyword as a substring.

    An empty keyword list keeps nothing. With ``matched_col`` the distinct matched keywords are
    added, sorted. A table of keywords may be of any size; its hits are joined by ``keys``, which
    name one row each.
    """
    if isinstance(keywords, DataFrame):
        hits = keyword_hits(df, keywords, keys, text_col)
        if not matched_col:
            return df.join(hits.select(*keys).distinct(), list(keys), "left_semi")
        return df.join(hits.groupBy(*keys).agg(F.array_sort(F.collect_list("keyword")).alias(matched_col)), list(keys))
    kws = sorted({k.lower() for k in keywords if k is not None})
    if not kws:
        return df.where(F.lit(False))
    out = df.where(text.has_keyword(text_col, kws))
    if matched_col:
        out = out.withColumn(matched_col, text.matched_keywords(text_col, text.keyword_array(kws)))
    return out


def latest_per_channel(df: DataFrame, n: int = 1000, channel_col: str = "channel",
                       rank_col: str = "rank") -> DataFrame:
    """The newest ``n`` messages of each channel (ts, then message_id, descending), ranked from 1.

    Applied before any text filter, so dropped messages use up the quota. Spark plans the
    filtered row number as a per-partition group limit before the shuffle, so a busy channel
    sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(channel_col).orderBy(F.col("ts").desc(), F.col("message_id").desc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def sender_text(sender_id) -> Column:
    s = F.col(sender_id) if isinstance(sender_id, str) else sender_id
    return F.when(s.isNull() | (s == 0), F.lit("Unknown")).otherwise(s.cast("string"))


def channel_name(title="channel_title", channel_id="channel_id") -> Column:
    """Display name: the title, or the decimal channel id when the title is null."""
    return F.coalesce(F.col(title), F.col(channel_id).cast("string"))


def project_messages(df: DataFrame, affiliated: Column | None = None, keep=()) -> DataFrame:
    """The collector's five-field record (plus the message key) from archive rows; ``keep``
    passes further columns through."""
    aff = affiliated if affiliated is not None else F.lit(None).cast("string")
    return df.select(
        *keep, "channel", "message_id",
        sender_text("sender_id").alias("sender_id"),
        dates.collector_date("ts").alias("date"),
        F.col("text").alias("message"),
        channel_name().alias("channel_name"),
        aff.alias("affiliated_channel"),
    )


def merge_lexicon(terms: DataFrame) -> DataFrame:
    """Overlay 'domain' valences on the 'base' lexicon; the domain value wins.

    One row per distinct term with the winning ``valence`` and the ``layer`` it came from.
    """
    rank = F.when(F.col("layer") == "domain", 2).when(F.col("layer") == "base", 1).otherwise(0)
    return (terms.where(F.col("layer").isin("domain", "base"))
            .groupBy("term")
            .agg(F.max_by(F.struct("valence", "layer"), rank).alias("_w"))
            .select("term", "_w.valence", "_w.layer"))


def base_lexicon(terms: DataFrame) -> DataFrame:
    """The analyser's lexicon: base layer only."""
    return terms.where(F.col("layer") == "base").select("term", "valence").dropDuplicates(["term"])


def enrich_messages(df: DataFrame, lexicon: DataFrame, key_cols: Sequence[str] = ("channel", "message_id"),
                    affiliated: Column | None = None, keep=()) -> DataFrame:
    """The collector's ten-column record for archive rows.

    URL origins, validated IPs and type-ordered hashes from the raw text, and sentiment scored
    against ``lexicon`` (the merged lexicon in the collector).
    """
    projected = project_messages(df, affiliated, keep)
    scored = sentiment.score_frame(projected, lexicon, list(key_cols), "message")
    return scored.select(
        *keep, "channel", "message_id", "sender_id", "date", "message", "channel_name",
        "affiliated_channel",
        iocs.url_origins("message").alias("urls"),
        iocs.valid_ips("message").alias("ips"),
        iocs.hashes("message", "collect").alias("hashes"),
        F.col("sentiment.neg").alias("neg"), F.col("sentiment.neu").alias("neu"),
        F.col("sentiment.pos").alias("pos"), F.col("sentiment.compound").alias("compound"),
    )


def conform_schema(df: DataFrame, required: Sequence[str] = REQUIRED_BATCH_COLUMNS) -> DataFrame:
    """Add each required column missing from ``df`` as a null string column."""
    missing = {c: F.lit(None).cast("string") for c in required if c not in df.columns}
    return df.withColumns(missing) if missing else df


def parse_message_dates(df: DataFrame, date_col: str = "date", ts_col: str = "ts") -> DataFrame:
    """Add the parsed instant of each collector date and keep only rows where it parses."""
    return df.withColumn(ts_col, dates.parse_collector_date(date_col)).where(F.col(ts_col).isNotNull())


def normalize_text_fields(df: DataFrame) -> DataFrame:
    """Remove characters that are not valid UTF-8 from message, channel_name and
    affiliated_channel, and lower-case the channel name; nulls stay null."""
    return df.withColumns({
        "message": text.drop_invalid_utf8("message"),
        "channel_name": F.lower(text.drop_invalid_utf8("channel_name")),
        "affiliated_channel": text.drop_invalid_utf8("affiliated_channel"),
    })


def analysed_rows(batches: DataFrame) -> DataFrame:
    """Collector rows as the analyser counts them: valid dates only, channel lower-cased and
    the stored compound score read as a double."""
    return parse_message_dates(batches).withColumns({
        "channel": F.lower(F.col("channel_name")),
        "compound": dates.parse_double("compound_sentiment"),
    })


def prepare_messages(batches: DataFrame, lexicon: DataFrame,
                     key_cols: Sequence[str] = ("batch_file", "row_no")) -> DataFrame:
    """The analyser's preparation of collector rows.

    Rows with invalid dates are dropped; text fields are repaired and the channel lower-cased;
    indicators (full URLs, unvalidated IPv4, hashes in text order) and sentiment (against
    ``lexicon``, the base lexicon in the analyser) are recomputed from the raw message.
    """
    kept = conform_schema(parse_message_dates(batches)).withColumn("raw_message", F.col("message"))
    df = normalize_text_fields(kept)
    df = df.withColumn("clean_text", text.clean_text("message"))
    scored = sentiment.score_frame(df, lexicon, list(key_cols), "raw_message")
    return scored.select(
        *key_cols, "ts", "sender_id", F.col("raw_message").alias("message"), "channel_name",
        "affiliated_channel", "clean_text",
        iocs.full_urls("raw_message").alias("urls"),
        iocs.ipv4_candidates("raw_message").alias("ips"),
        iocs.hashes("raw_message", "analyze").alias("hashes"),
        F.col("sentiment.compound").alias("compound"),
        sentiment.threat_level(F.col("sentiment.compound"), "analyze").alias("threat_level"),
    )


def read_enriched(batches: DataFrame) -> DataFrame:
    """Collector rows with the three IOC texts split into lists and the sentiment text parsed."""
    score_schema = "struct<neg:double,neu:double,pos:double,compound:double>"
    parsed = F.from_json(F.col("sentiment"), score_schema, {"allowSingleQuotes": "true",
                                                            "mode": "PERMISSIVE"})
    parts = [parsed[name].isNotNull() for name in ("neg", "neu", "pos", "compound")]
    whole = F.when(parts[0] & parts[1] & parts[2] & parts[3], parsed)
    return batches.withColumn("_s", whole).select(
        "batch_file", "row_no", "sender_id",
        dates.parse_collector_date("date").alias("ts"),
        "message", "channel_name", "affiliated_channel",
        dates.parse_double("compound_sentiment").alias("compound_sentiment"),
        F.col("_s.neg").alias("neg"), F.col("_s.neu").alias("neu"),
        F.col("_s.pos").alias("pos"), F.col("_s.compound").alias("compound"),
        iocs.split_list("urls").alias("urls"),
        iocs.split_list("ip_addresses").alias("ips"),
        iocs.split_list("hashes").alias("hashes"),
    )
