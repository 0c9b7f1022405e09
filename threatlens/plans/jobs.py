"""The three end-to-end jobs: collect, analyse and export.

Each takes the stored tables and an output folder, writes its files, and returns its main
result as a DataFrame read back from what it wrote (or computed alongside it).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators import aggregates as A
from threatlens.operators import clustering as C
from threatlens.operators import graph as G
from threatlens.operators import messages as M
from threatlens.operators import reports as R
from threatlens.operators import stix as S
from threatlens.sources import archive as AR
from threatlens.sources import files
from threatlens.sources.tables import read_table, watch_list
from threatlens.session import fresh_work_dir, keep

COLLECT_COLUMNS = ["channel", "message_id", "depth", "sender_id", "date", "message", "channel_name",
                   "affiliated_channel", "urls", "ips", "hashes", "compound"]


def collect(archive: DataFrame, links: DataFrame, keywords: Sequence[str] | DataFrame, lexicon: DataFrame,
            out_dir: str, n: int = 1000, depth: int = 2, batch_size: int = 100) -> dict:
    """Discover channels, keep each visited channel's newest keyword hits, enrich them, and write
    CSV batches, the consolidated dataset and the collection report under ``out_dir``.

    Returns the kept rows plus the paths written.
    """
    # Only keyword hits are stored; discovery and the result both start from them.
    passing = G.passing_messages(AR.current_messages(archive), keywords, n).transform(keep)
    visited = G.discover(archive, links, keywords, depth, edges=G.mention_edges(passing))
    tagged = passing.join(visited.select("channel", "depth", "parent_name"), "channel")
    enriched = M.enrich_messages(tagged, lexicon, affiliated=F.col("parent_name"), keep=("depth",))
    enriched = enriched.withColumn("sentiment", F.struct("neg", "neu", "pos", "compound")).transform(keep)
    batch_path = files.write_message_batches(enriched, f"{out_dir}/batches", batch_size)
    records = files.read_message_batches(enriched.sparkSession, batch_path).transform(keep)
    consolidated = files.consolidate(records, f"{out_dir}/consolidated")
    report = R.collection_report(records)
    report_path = files.write_json_document(report, f"{out_dir}/report")
    return {"messages": enriched.select(*COLLECT_COLUMNS), "batches": batch_path,
            "consolidated": consolidated, "report": report_path}


def analyze(batches: DataFrame, lexicon: DataFrame, out_dir: str, as_of: str) -> dict:
    """Clean and rescore collector rows, summarise, cluster, and write the threat report and
    the daily timeline under ``out_dir``. Returns the prepared rows with their cluster label."""
    prepared = M.prepare_messages(batches, lexicon).transform(keep)
    analysed = prepared.withColumn("channel", F.col("channel_name"))
    summary = R.threat_analysis_of(analysed)
    report = R.threat_report_of(analysed, as_of)
    report_path = files.write_json_document(report, f"{out_dir}/report")
    summary_path = files.write_json_document(summary, f"{out_dir}/summary")
    timeline_path = f"{out_dir}/timeline"
    A.daily_threat_timeline(analysed).write.parquet(timeline_path)
    keys = ["batch_file", "row_no"]
    vectors, groups = C.stored_vectors(prepared, keys)
    labels = C.cluster_labels(groups, C.exact_vector_pairs(vectors, groups, keys), keys)
    result = prepared.join(labels, keys).select(
        *keys, "ts", "channel_name", "compound", "threat_level", "cluster",
        F.size("urls").alias("urls"), F.size("ips").alias("ips"), F.size("hashes").alias("hashes"))
    return {"messages": result, "summary": summary_path, "report": report_path,
            "timeline": timeline_path}


def export(batches: DataFrame, report: DataFrame, out_dir: str, as_of: str,
           source_name: str = S.DEFAULT_SOURCE_NAME) -> dict:
    """Turn collector rows and their threat report into STIX objects and write them as one bundle.

    Rows with invalid dates are set aside and counted. Returns one row per exported object.
    """
    rejected = S.rejected_rows(batches).count()
    others = S.objects_without_report(batches, as_of, source_name).transform(keep)
    summary = S.stix_report(others, report, as_of, source_name).transform(keep)
    bundle_id = f"bundle--{uuid.uuid5(uuid.NAMESPACE_URL, source_name + '|' + as_of)}"
    bundle_path = files.write_lines(S.bundle_lines(others, summary, bundle_id, as_of), out_dir)
    objects = others.unionByName(summary.select(F.lit("report").alias("type"), "name"), allowMissingColumns=True)
    js = F.col("json")
    table = objects.select(
        F.col("type").alias("object_type"), "name",
        F.get_json_object(js, "$.pattern").alias("pattern"),
        F.get_json_object(js, "$.confidence").cast("int").alias("confidence"),
        F.get_json_object(js, "$.first_seen").alias("first_seen"),
        F.get_json_object(js, "$.last_seen").alias("last_seen"))
    return {"objects": table, "rejected": rejected, "bundles": bundle_path}


# Queries of (spark, folder) -------------------------------------------------------------------

AS_OF = "2026-01-01T00:00:00Z"


def collect_threat_messages(spark: SparkSession, folder: str) -> DataFrame:
    res = collect(read_table(spark, folder, "chat_archive"), read_table(spark, folder, "initial_links"),
                  watch_list(read_table(spark, folder, "watch_keywords")),
                  M.merge_lexicon(read_table(spark, folder, "sentiment_terms")).select("term", "valence"),
                  fresh_work_dir(spark, "collect"))
    return res["messages"]


def analyze_message_batches(spark: SparkSession, folder: str) -> DataFrame:
    res = analyze(read_table(spark, folder, "scraped_batches"),
                  M.base_lexicon(read_table(spark, folder, "sentiment_terms")),
                  fresh_work_dir(spark, "analyze"), AS_OF)
    return res["messages"]


def export_stix_bundle(spark: SparkSession, folder: str) -> DataFrame:
    b = read_table(spark, folder, "scraped_batches")
    res = export(b, R.threat_report(b, AS_OF), fresh_work_dir(spark, "export"), AS_OF)
    return res["objects"]
