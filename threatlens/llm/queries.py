"""The operators of this subpackage applied to stored tables: ``documents``, ``labels``,
``conversations``, ``benchmark`` and ``embeddings`` in one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm import (bpe, chat, decontamination, language, licenses, mixing, near_copies, passages, quality, ranked_search,
                            token_counts, vectors)
from threatlens.operators.sequence import with_sequence
from threatlens.session import fresh_work_dir
from threatlens.sources.tables import read_table


def _fold(folds: int) -> Column:
    """Which of the folds a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a classifier learned from the labels of two folds of
    three; ``held_out`` marks the third."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = quality.score(docs, quality.train(docs, labels.where(_fold(3) != 1)))
    return scores.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_totals(spark: SparkSession, folder: str, limit: int = 512, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes the token limit of a sequence.

    ``cache`` names a lasting folder of counts that later runs use again; without it every text is
    encoded.
    """
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"),
                                       cache or fresh_work_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model learned from three folds of four;
    ``held_out`` marks the fourth."""
    docs = read_table(spark, folder, "documents")
    found = language.predict(docs, language.train(docs.where(_fold(4) != 2)))
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode the ids, with digests of both to compare with the text."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations stored one row per turn, and sum up what is read back."""
    rows = conversations.select("conv_id", "turn", "role", "text")
    turns = chat.join_turns(chat.table_turns(rows, ["conv_id", "turn"]), "conv_id", "turn")
    back = chat.read_turns(chat.format_turns(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that state a licence, and which."""
    templates = spark.createDataFrame([*licenses.NOTICES.items(), *licenses.TEXTS], "license string, text string")
    return licenses.scan(read_table(spark, folder, "documents"), templates)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, in whatever order."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, linked at 80 % of common four-word shingles."""
    return near_copies.near_copies(read_table(spark, folder, "documents"), length=4, similar=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has as well."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked at a cosine of 0.9."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"), 0.9)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that is half as large again as the corpus. Sources in
    the order of their names weigh 5, 2, 1, 5, 2, 1, ..."""
    docs = read_table(spark, folder, "documents")
    names = with_sequence(docs.select("source").distinct(), [F.asc_nulls_last("source")], "number")
    weights = names.select("source", F.element_at(F.array(*map(F.lit, (5, 2, 1))), (F.col("number") % 3 + 1).cast("int")).alias("weight"))
    layout = mixing.lay_out(docs, weights)
    return mixing.words_taken(layout, mixing.schedule(layout)).select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
