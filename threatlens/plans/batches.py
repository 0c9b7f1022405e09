"""Queries over the collector's batch rows (``scraped_batches``), one function of (spark, folder).

Analyser queries work on *analysed rows*: rows with a valid date, channel lower-cased and the
stored compound score read as a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions import dates, sentiment
from threatlens.operators import aggregates as A
from threatlens.operators import campaigns
from threatlens.operators import indicators as I
from threatlens.operators import messages as M
from threatlens.operators import repairs
from threatlens.operators import reports as R
from threatlens.sources import files
from threatlens.sources.tables import read_table
from threatlens.session import fresh_work_dir

KEY = ["batch_file", "row_no"]
AS_OF = "2026-01-01T00:00:00Z"


def batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scraped_batches")


def analysed(spark: SparkSession, folder: str) -> DataFrame:
    return M.analysed_rows(batches(spark, folder))


def explode_iocs(spark: SparkSession, folder: str) -> DataFrame:
    return I.explode_iocs(batches(spark, folder))


def classify_threat_level(spark: SparkSession, folder: str) -> DataFrame:
    b = batches(spark, folder).withColumn("compound", dates.parse_double("compound_sentiment"))
    parts = [b.select(*KEY, F.lit(p).alias("profile"),
                      sentiment.threat_level(F.col("compound"), p).alias("threat_level"))
             for p in ("analyze", "collect")]
    return parts[0].unionByName(parts[1])


def score_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return batches(spark, folder).select(
        *KEY, sentiment.confidence(dates.parse_double("compound_sentiment")).alias("confidence"))


def prepare_messages(spark: SparkSession, folder: str) -> DataFrame:
    lex = M.base_lexicon(read_table(spark, folder, "sentiment_terms"))
    return M.prepare_messages(batches(spark, folder), lex)


def normalize_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    return M.normalize_text_fields(batches(spark, folder)).select(
        *KEY, "message", "channel_name", "affiliated_channel")


def parse_message_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a valid date; the number of rejected rows is saved as a JSON document."""
    rows = batches(spark, folder)
    valid = dates.parse_collector_date("date").isNotNull()
    counts = rows.agg(F.count_if(~valid).alias("rejected"), F.count_if(valid).alias("kept"))
    files.write_json_document(counts, fresh_work_dir(spark, "parsed-dates"))
    return M.parse_message_dates(rows).select(*KEY, "ts")


def read_enriched_messages(spark: SparkSession, folder: str) -> DataFrame:
    return M.read_enriched(batches(spark, folder))


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.corpus_summary(batches(spark, folder))


def threat_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.threat_level_counts(batches(spark, folder))


def ioc_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.ioc_totals(batches(spark, folder))


def channel_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return A.channel_statistics(analysed(spark, folder))


def daily_threat_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_threat_timeline(analysed(spark, folder))


def daily_threat_levels(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_threat_levels(analysed(spark, folder))


def channel_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return A.channel_activity_span(batches(spark, folder))


def channel_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.channel_sentiment_trend(analysed(spark, folder))


def ioc_reuse_across_runs(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.reuse_across_runs(read_table(spark, folder, "scheduled_batches"))


def top_channels(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_channels(analysed(spark, folder))


def top_threats(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_threats(analysed(spark, folder))


def approx_compound_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_compound_quantiles(analysed(spark, folder))


def collection_report(spark: SparkSession, folder: str) -> DataFrame:
    """The collection report, saved as JSON and read back."""
    report = R.collection_report(batches(spark, folder))
    out = fresh_work_dir(spark, "collection-report")
    path = files.write_json_document(report, out)
    return files.read_json_document(spark, path, report.schema)


def threat_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return R.threat_analysis(batches(spark, folder))


def threat_report(spark: SparkSession, folder: str) -> DataFrame:
    """The threat report, also saved as JSON next to the daily timeline table."""
    report = R.threat_report(batches(spark, folder), AS_OF)
    out = fresh_work_dir(spark, "threat-report")
    path = files.write_json_document(report, f"{out}/report")
    A.daily_threat_timeline(analysed(spark, folder)).write.parquet(f"{out}/timeline")
    return files.read_json_document(spark, path, R.THREAT_REPORT_SCHEMA)


def write_threat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save the threat report as one JSON document and read it back with the report schema."""
    report = R.threat_report(batches(spark, folder), AS_OF)
    out = fresh_work_dir(spark, "threat-report")
    path = files.write_json_document(report, out)
    return files.read_json_document(spark, path, R.THREAT_REPORT_SCHEMA)


def consolidate_messages(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_work_dir(spark, "consolidated")
    path = files.consolidate(batches(spark, folder), out)
    return files.read_consolidated(spark, path)


def write_message_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Write enriched rows as bounded CSV batches and read them back."""
    enriched = M.read_enriched(batches(spark, folder))
    rows = batches(spark, folder).select(*KEY, "date", "sentiment", "compound_sentiment").join(
        enriched.select(*KEY, "sender_id", "message", "channel_name", "affiliated_channel",
                        "urls", "ips", "hashes"), KEY)
    out = fresh_work_dir(spark, "batches")
    written = files.write_message_batches(rows, out, batch_size=100)
    return files.read_message_batches(spark, written, with_file=True).select(
        F.col("batch_file").alias("file"), *files.BATCH_FIELDS)


def backfill_stored_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose stored indicators differ from their message's; all rows are stored by day, corrected."""
    rows = batches(spark, folder)
    repairs.write_corrected(repairs.by_day(rows), fresh_work_dir(spark, "corrected"))
    return repairs.list_differences(rows)
