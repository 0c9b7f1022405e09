"""Which of many keywords a text contains, without testing every keyword on every text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 6
"""Keywords are looked up by a run of this many of their characters, shorter ones by all of them."""


def _runs(text: str, length: int) -> Column:
    """All runs of so many characters, overlapping ones too."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))


def keyword_hits(messages: DataFrame, keywords: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``keyword``: every distinct lower-cased keyword that a message's lower-cased text
    contains.

    Each keyword is indexed by that of its runs of characters which the fewest keywords have, so common
    beginnings such as ``https:`` don't bring texts and keywords together. A join on the runs of the texts
    finds the candidates, and a search of the text decides. Null texts contain nothing.
    """
    listed = keywords.select(F.lower("keyword").alias("keyword")).where("keyword is not null").distinct()
    sized = listed.withColumn("n", F.least(F.length("keyword"), F.lit(RUN)))
    lengths = sorted(row["n"] for row in sized.select("n").distinct().collect())  # 0 to RUN
    if not lengths:
        return messages.select(*keys, F.col(text_col).alias("keyword")).limit(0)
    own = F.coalesce(*[F.when(F.col("n") == n, _runs("keyword", n)) for n in lengths])
    runs = sized.select("keyword", F.explode(F.array_distinct(own)).alias("run"))
    shared = runs.groupBy("run").agg(F.count("*").alias("shared"))
    index = runs.join(shared, "run").groupBy("keyword").agg(F.min(F.struct("shared", "run"))["run"].alias("run"))
    texts = messages.select(*keys, F.lower(text_col).alias("lower_text")).where("lower_text is not null")
    held = texts.select(*keys, F.explode(F.array_distinct(F.concat(*[_runs("lower_text", n) for n in lengths]))).alias("run"))
    candidates = held.join(index, "run").select(*keys, "keyword").distinct()
    return candidates.join(texts, list(keys)).where(F.instr("lower_text", F.col("keyword")) > 0).select(*keys, "keyword").distinct()
