"""Near-duplicate queries over collector rows: vectors, pairs, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators import clustering as C
from threatlens.operators import messages as M
from threatlens.sources import files
from threatlens.sources.tables import read_table
from threatlens.session import fresh_work_dir, keep

KEY = ["batch_file", "row_no"]


def _prepared(spark: SparkSession, folder: str):
    return C.stored_vectors(C.documents(read_table(spark, folder, "scraped_batches")), KEY)


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    docs = C.documents(read_table(spark, folder, "scraped_batches"))
    return C.tfidf_vectors(docs, KEY)


def similar_message_pairs(spark: SparkSession, folder: str) -> DataFrame:
    vectors, groups = _prepared(spark, folder)
    pairs = C.exact_vector_pairs(vectors, groups, KEY)
    return C.document_pairs(groups, pairs, KEY)


def approx_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    vectors, groups = _prepared(spark, folder)
    pairs = C.lsh_vector_pairs(vectors, groups)
    return C.document_pairs(groups, pairs, KEY)


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    vectors, groups = _prepared(spark, folder)
    pairs = C.exact_vector_pairs(vectors, groups, KEY)
    return C.cluster_labels(groups, pairs, KEY)


def cluster_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _labels(spark, folder)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per cluster; the number of clusters, the largest and the noise are saved as JSON."""
    sizes = C.cluster_sizes(_labels(spark, folder)).transform(keep)
    files.write_json_document(C.cluster_summary(sizes), fresh_work_dir(spark, "cluster-summary"))
    return sizes


def cluster_topics(spark: SparkSession, folder: str) -> DataFrame:
    vectors, groups = _prepared(spark, folder)
    labels = C.cluster_labels(groups, C.exact_vector_pairs(vectors, groups, KEY), KEY)
    return C.cluster_topics(labels, vectors, KEY)


def cross_channel_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters whose documents carry two or more distinct channel names."""
    labels = _labels(spark, folder).where(F.col("cluster") != -1)
    rows = M.parse_message_dates(read_table(spark, folder, "scraped_batches")).select(
        *KEY, "channel_name", "ts")
    joined = labels.join(rows, KEY)
    out = joined.groupBy("cluster").agg(
        F.count("*").alias("size"), F.count_distinct("channel_name").alias("channels"),
        F.min("ts").alias("first_date"), F.max("ts").alias("last_date"))
    return out.where(F.col("channels") >= 2)
