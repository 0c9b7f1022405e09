"""Prepare a document table for training: filter, deduplicate, decontaminate and encode it.

Each stage is a function of (spark, docs, folder) that works on all documents its predecessor kept.
``docs`` has ``doc_id`` and ``text``; other columns stay until the last stage. ``folder`` holds the
tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm import bpe, decontamination, near_copies, passages, quality
from threatlens.llm.storage import written
from threatlens.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learned from the labels finds good."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the least id, of each group of near copies; rows without an id stay."""
    copies = written(near_copies.near_copies(docs).where(~F.col("kept")).select("doc_id"), "near-copies")
    single = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return single.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that an earlier one has as well."""
    return passages.remove_passages(docs, written(passages.repeated_passages(docs), "repeated-passages"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = written(decontamination.find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, its token ``ids``, their number, and the ``text`` that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    # Written in between, so that an executor runs one Python process a task and not two.
    decoded = bpe.decode(written(bpe.encode(docs, ranks), "token-ids"), ranks)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.decode("bytes", "UTF-8").alias("text"))


STAGES = [
    ("quality filter", drop_poor_texts),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
