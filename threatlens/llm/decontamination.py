"""Benchmark decontamination by greedy string tiling.

Runs of five words that a document shares with a benchmark item are seeds. For each pair that has
enough of them, the longest common run of words not yet marked is found by Karp-Rabin hashes and
marked in both, again and again. Tiles may stand in any order, so reordered passages count too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threatlens.llm.storage import key_filter, map_batches, may_hold, written
from threatlens.llm.words import chunks, mix, shingles, words

TILE = 5
COVERED = 0.8

_PRIME = 0xC2B2AE3D27D4EB4F
_INVERSE = pow(_PRIME, -1, 1 << 64)


def _windows(sums: np.ndarray, back: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all runs of `length` unmarked words."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    at = np.flatnonzero(taken[length:] == taken[:-length])
    return at, (sums[at + length] - sums[at]) * back[at]


def tile(item: np.ndarray, text: np.ndarray, least: int = TILE) -> list[tuple[int, int, int]]:
    """Tiles (place in item, place in text, words), longest first, each of at least `least` words.

    Words are 64-bit hashes; 0 stands for a gap that no tile crosses.
    """
    sides = []
    for values in (item, text):
        power = np.full(len(values) + 1, _PRIME, np.uint64)
        back = np.full(len(values) + 1, _INVERSE, np.uint64)
        power[0] = back[0] = 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values) * np.multiply.accumulate(power)[:-1], dtype=np.uint64)])
        sides.append((sums, np.multiply.accumulate(back), values != 0))
    found = []
    longest = min(len(item), len(text))
    while longest >= least:
        low, high, match = least, longest, None
        while low <= high:  # a common run of n words holds one of n - 1
            length = (low + high + 1) // 2 if match or low < high else low
            (at_item, own), (at_text, other) = (_windows(*side, length) for side in sides)
            _, i, j = np.intersect1d(own, other, return_indices=True)
            if len(i):
                first = np.lexsort((at_text[j], at_item[i]))[0]
                match, low = (int(at_item[i][first]), int(at_text[j][first]), length), length + 1
            else:
                high = length - 1
        if match is None:
            break
        found.append(match)
        longest = match[2]
        sides[0][2][match[0] : match[0] + longest] = False
        sides[1][2][match[1] : match[1] + longest] = False
    return found


def _item_words(benchmark: DataFrame) -> DataFrame:
    """``item_id``, its ``item_words`` (hashes) and ``seeds``; items without words are left out."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                of = words(part.column("text"))
                runs, at = shingles(of, TILE)
                yield pa.RecordBatch.from_arrays([
                    part.column("item_id"), _lists(of.hashes, of.offsets), _lists(runs, at)], ["item_id", "item_words", "seeds"])

    items = benchmark.where("item_id is not null").select("item_id", F.col("text").cast("string"))
    kind = items.schema["item_id"].dataType.simpleString()
    return map_batches(items, hashed, f"item_id {kind}, item_words array<long>, seeds array<long>").where(F.size("seeds") > 0)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values.astype(np.int64)))


def _seeded(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """``doc_id``, ``seeds`` that an item may hold, and the ``words`` they cover with gaps as 0."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                of = words(part.column("text"))
                runs, at = shingles(of, TILE)
                hit = may_hold(shared.value, runs)
                ids = part.column("doc_id")
                rows: list[tuple[int, np.ndarray, np.ndarray]] = []
                count = np.concatenate([[0], np.cumsum(hit)])[at]
                for i in np.flatnonzero(np.diff(count)):
                    own = hit[at[i] : at[i + 1]]
                    text = of.hashes[of.offsets[i] : of.offsets[i + 1]]
                    cover = np.convolve(own, np.ones(TILE, np.int64))[: len(text)] > 0
                    edge = cover | np.concatenate([[False], cover[:-1]])  # one gap after each run
                    rows.append((i, runs[at[i] : at[i + 1]][own], np.where(cover, text, np.uint64(0))[edge]))
                sizes = [np.cumsum([0, *(len(r[k]) for r in rows)]) for k in (1, 2)]
                flat = [np.concatenate([np.empty(0, np.uint64), *(r[k] for r in rows)]) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([r[0] for r in rows], pa.int64())), *map(_lists, flat, sizes)], ["doc_id", "seeds", "words"])

    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string"))
    return map_batches(texts, hits, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, seeds array<long>, words array<long>")


def find_leaks(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """Documents that hold most of a benchmark item: ``doc_id``, ``item_id``, ``coverage`` (share
    of the item's words in tiles) and ``tiles``.

    A-Z count as a-z. Null and empty texts and items match nothing, and an item of fewer than five
    words only a text of just these words. Rows that repeat a ``doc_id`` count as one document.
    """
    items = written(_item_words(benchmark), "benchmark-words")
    item_seeds = (items.select("item_id", F.size("item_words").alias("size"), F.explode("seeds").alias("seed"))
                  .groupBy("item_id", "size", "seed").agg(F.count("*").alias("times")))
    found = written(_seeded(docs, key_filter(item_seeds, F.col("seed"))), "seeded-documents")
    seeds = found.select("doc_id", F.explode("seeds").alias("seed")).distinct()
    # Tiles of five words and more that cover the share c of n words hold at least c * n / 5 seeds,
    # each counted as often as the item has it. So an item's commonest seeds, fewer than that, can be
    # left out: a document with enough seeds has others too, and common phrases make no pairs.
    common = Window.partitionBy("item_id").orderBy(F.desc("holding"), "seed")
    probes = (item_seeds.join(seeds.groupBy("seed").agg(F.count("*").alias("holding")), "seed")
              .withColumn("needed", F.ceil(F.round(F.col("size") * covered / TILE, 6)))
              .withColumn("spared", F.sum("times").over(common)).where("spared >= needed"))
    left_out = F.min(F.col("spared") - F.col("times")).over(Window.partitionBy("item_id"))
    pairs = (seeds.join(probes.select("item_id", "seed", "times", "needed", left_out.alias("left_out")), "seed")
             .groupBy("doc_id", "item_id").agg(F.sum("times").alias("count"), F.first("needed").alias("needed"), F.first("left_out").alias("left_out"))
             .where("count + left_out >= needed"))

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share, number = [], []
            for item, text in zip(batch.column("item_words"), batch.column("words"), strict=True):
                item, text = (x.values.to_numpy().view(np.uint64) for x in (item, text))
                tiles = tile(item, text, min(TILE, len(item)))
                share.append(sum(t[2] for t in tiles) / len(item))
                number.append(len(tiles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array(share, pa.float64()), pa.array(number, pa.int32())],
                ["doc_id", "item_id", "coverage", "tiles"])

    texts = pairs.select("doc_id", "item_id").join(items.select("item_id", "item_words"), "item_id").join(
        found.select("doc_id", "words"), "doc_id")
    kinds = [texts.schema[name].dataType.simpleString() for name in ("doc_id", "item_id")]
    return (map_batches(texts.select("doc_id", "item_id", "item_words", "words"), tiled,
                        f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, tiles int")
            .where(F.col("coverage") >= covered)
            .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.min("tiles").alias("tiles")))
