"""Token counts with a cache of digests: a text is encoded once for each tokenizer version.

The cache is a Parquet folder of (digest of the text, digest of the tokenizer file, count). Texts
whose digest is there are not encoded again; new counts are appended.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.bpe import SPLIT
from threatlens.llm.storage import map_batches, read_file, written
from threatlens.llm.words import chunks

LONG_BLANK = 10_000
BLANKS = re.compile(rf"\s{{{LONG_BLANK}}}")
CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def _byte_level_ranks(model: dict) -> dict[bytes, int] | None:
    """Byte tokens of a plain byte-level BPE model whose merges follow the order of its ids.

    Such a file names each byte by a printable character: itself where it is one, else the next
    unused character from U+0100.
    """
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    splitter = model.get("pre_tokenizer") or {}
    if model["model"].get("type") != "BPE" or model.get("normalizer") or any(splitter.get(k) != v for k, v in plain.items()):
        return None
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    special = {t["content"] for t in model["added_tokens"]}
    vocabulary = model["model"]["vocab"]
    order = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
    if order != sorted(order):
        return None
    return {bytes(names[c] for c in token): rank for token, rank in vocabulary.items() if token not in special}


def _counter(path: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """How many tokens the library of a tokenizer file gives each text, without added ones."""
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = json.loads(content)
    ranks = _byte_level_ranks(model)
    if ranks is None:
        return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    import tiktoken

    # The same counts as the file's own library gives, in a seventh of the time. Only very long runs of
    # white space are beyond it.
    encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks,
                                 special_tokens={t["content"]: t["id"] for t in model["added_tokens"]})
    return lambda texts: [len(tokenizer.encode(text, add_special_tokens=False)) if len(text) > LONG_BLANK and BLANKS.search(text)
                          else len(encoding.encode(text, allowed_special="all")) for text in texts]


def _encoded(texts: DataFrame, tokenizer_path: str, content: bytes) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(content)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = None
        for batch in batches:
            count = count or _counter(tokenizer_path, shared.value)
            for part in chunks(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("digest"), pa.array(np.array(count(part.column("text").to_pylist()), np.int64))], ["digest", "n_tokens"])

    return map_batches(texts.select("digest", "text"), counted, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text; null counts as empty.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library or a ``.model`` file of
    sentencepiece. Texts with equal content are encoded once, and not at all if ``cache_path``
    (a Parquet folder, made if absent) holds their count. One row for each row of ``docs``.
    """
    spark = docs.sparkSession
    content = read_file(tokenizer_path)
    version = hashlib.sha256(content).hexdigest()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    ids = texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    try:
        spark.read.schema(CACHE_SCHEMA).parquet(cache_path).limit(0).collect()
    except AnalysisException:
        spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache_path)

    def counts() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # One document stands for each distinct text, so only its text is moved and encoded.
    misses = (ids.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
              .join(counts(), "digest", "left_anti").select("doc_id", "digest"))
    without_id = texts.where("doc_id is null").dropDuplicates(["digest"])
    chosen = texts.join(misses.hint("shuffle_hash"), ["doc_id", "digest"], "left_semi").unionByName(without_id)
    (_encoded(chosen, tokenizer_path, content).select("digest", F.lit(version).alias("tokenizer"), "n_tokens")
     .write.mode("append").parquet(cache_path))
    # Written, so that Spark can split the rows of a text that many documents have.
    return ids.join(written(counts(), "token-counts"), "digest").select("doc_id", "n_bytes", "n_tokens")
