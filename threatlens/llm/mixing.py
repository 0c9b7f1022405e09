"""Mixing the sources of a corpus to target weights by a low-discrepancy schedule.

Each source's documents are laid in a row in shuffled order and cut into blocks of equally many
words. The slots of the mix are the points of a van der Corput sequence: every source owns a part of
the unit interval as wide as its number of blocks, and a slot takes the next block of the source that
its point falls on. So every stretch of the mix, long or short, holds the sources in the ratio of the
whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threatlens.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
_EARLIER = (Window.unboundedPreceding, -1)


def _place(rows: DataFrame, group: Sequence[str], bucket: Column, order: Sequence[str], value: Column) -> DataFrame:
    """Add ``place``: the sum of ``value`` over the rows of the group that come earlier by
    (``bucket``, ``order``).

    Rows are ordered within their bucket only, and each group's buckets by one total each, so that a
    group of any size spreads over many tasks.
    """
    cut = rows.withColumn("bucket", bucket)
    totals = cut.groupBy(*group, "bucket").agg(F.sum(value).alias("total"))
    before = F.sum("total").over(Window.partitionBy(*group).orderBy("bucket").rowsBetween(*_EARLIER))
    inside = F.sum(value).over(Window.partitionBy(*group, "bucket").orderBy(*order).rowsBetween(*_EARLIER))
    starts = totals.select(*group, "bucket", F.coalesce(before, F.lit(0)).alias("start"))
    return (cut.withColumn("inside", F.coalesce(inside, F.lit(0))).join(starts, [*group, "bucket"])
            .withColumn("place", F.col("start") + F.col("inside")).drop("bucket", "start", "inside"))


def _shuffled(*columns: str) -> Column:
    """One of 4,096 buckets that follow the order of a hash."""
    return F.shiftright(F.xxhash64(*columns), 52)


def _targets(sources: DataFrame, share: float, repeats: int) -> DataFrame:
    """Add ``target``: ``share`` of all words dealt by weight, at most ``repeats`` times a source's
    size; what a full source leaves goes to the others by weight."""
    limit = F.col("source_size") * repeats
    level, full = 0.0, -1
    while True:  # ends after as many rounds as sources fill up one after another, at most
        is_full = F.col("weight") * level >= limit
        now = sources.agg(F.sum("source_size").alias("words"), F.count_if(is_full).alias("full"),
                          F.sum(F.when(is_full, limit)).alias("taken"), F.sum(F.when(~is_full, F.col("weight"))).alias("weight")).first()
        if now["full"] == full or not now["weight"]:
            break
        full = now["full"]
        level = (share * now["words"] - (now["taken"] or 0)) / now["weight"]
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))


def lay_out(docs: DataFrame, weights: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Every document with its place in its source: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words the mix takes of the source) and ``place`` (words before it in
    the source's shuffled row).

    ``docs`` has ``doc_id``, ``source`` and ``text``, ``weights`` a positive ``weight`` for each
    ``source``; null is a source of its own. A source without weight is left out of the mix: its target
    is 0. ``share`` is the size of the mix over that of ``docs``; no document is taken more than
    ``repeats`` times. Null text has no words. Rows that repeat an id each count.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key")
    sized = written(docs.select("doc_id", "source", named, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    totals = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    weighted = totals.join(weights.groupBy(named).agg(F.max("weight").cast("double").alias("weight")), "key", "left")
    sources = _targets(written(weighted.fillna(0.0, ["weight"]), "sources"), share, repeats)
    placed = _place(sized.withColumn("order", F.xxhash64("doc_id")), ["key"], _shuffled("doc_id"), ["order", "doc_id", "size"], F.col("size"))
    return written(placed.join(sources, "key").select("doc_id", "source", "key", "size", "source_size", "target", "place"), "layout")


def _slots(layout: DataFrame, block: int) -> DataFrame:
    """``key``, ``block`` and ``slot``: when the mix takes each block of each source."""
    sources = layout.groupBy("key").agg(F.ceil(F.floor(F.max("target")) / block).alias("blocks")).where("blocks > 0")
    owned = written(_place(sources, [], _shuffled("key"), ["key"], F.col("blocks")), "shares")
    bits = max(int(owned.agg(F.sum("blocks")).first()[0] or 1) - 1, 1).bit_length()
    # Long shares are dealt to tasks in runs of 65,536 points.
    runs = owned.select("key", "place", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1, F.lit(1 << 16).cast("long"))).alias("run"))
    points = (runs.repartition("key", "run")
              .select("key", F.explode(F.sequence(F.col("place") + F.col("run"), F.col("place") + F.least(F.col("run") + (1 << 16), "blocks") - 1)).alias("point")))
    # Point i of the sequence is i with its bits reversed, over 2 ** bits.
    slots = points.select("key", F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long").alias("slot"))
    return _place(slots, ["key"], F.shiftright("slot", 12), ["slot"], F.lit(1)).withColumnRenamed("place", "block")


def schedule(layout: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The mix: ``slot``, ``source``, ``doc_id``, the ``place`` of the document, and the words
    [``first_word``, ``first_word`` + ``n_words``) of it that the slot takes.

    Slots follow each other by number; numbers may be missing. All slots hold ``block`` words, but the
    last of each source holds what is left of its target. Takes what :func:`lay_out` returns.
    """
    words = F.floor("target")
    used = layout.where((F.col("size") > 0) & (F.col("place") < words))
    passes = used.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(floor(target) - place - 1) div source_size"))))
    spans = (passes.withColumn("first", F.col("pass") * F.col("source_size") + F.col("place"))
             .withColumn("last", F.least(F.col("first") + F.col("size"), words)))
    pieces = (spans.withColumn("block", F.explode(F.sequence(F.expr(f"first div {block}"), F.expr(f"(last - 1) div {block}"))))
              .withColumn("from", F.greatest("first", F.col("block") * block))
              .withColumn("to", F.least("last", (F.col("block") + 1) * block)))
    return (pieces.join(_slots(layout, block), ["key", "block"])
            .select("slot", "source", "key", "doc_id", "place", (F.col("from") - F.col("first")).alias("first_word"), (F.col("to") - F.col("from")).alias("n_words")))


def words_taken(layout: DataFrame, mix: DataFrame) -> DataFrame:
    """``layout`` with ``taken``: how many words the mix takes of each document, repeats counted."""
    taken = mix.groupBy("key", "place").agg(F.sum("n_words").alias("taken"))
    with_words = layout.where("size > 0").join(taken, ["key", "place"], "left")
    return with_words.fillna(0, ["taken"]).unionByName(layout.where("size = 0").withColumn("taken", F.lit(0).cast("long")))
