"""Runs: stretches of a text that repeat the same few words over and over.

Squares (a stretch of words and the same stretch again) are caught by blocks of 1, 2, 4, ... words. A
catcher stands over every completed block and watches the words after it; when they bring the block
back, the distance is a period. Neighbouring catchers that report the same period belong to one run,
whose ends are found by comparing on from them word by word.

A run of four periods and more is never missed: with blocks of b words that begin every b / 2 words, it
holds a block of at least one and less than two periods together with its next occurrence, and such a
block comes back after exactly one period. The catchers of one size move together, for all texts of a
batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.storage import map_batches
from threatlens.llm.words import chunks, mix

MIN_WORDS = 6
MIN_PERIODS = 4
RUN = "struct<start: long, length: long, period: long>"


def _caught(blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Catchers of one size that saw their block again, and after how many words (more than size / 2).

    ``blocks`` holds a hash of the ``size`` words from each word on.
    """
    step = max(size // 2, 1)
    after = np.lib.stride_tricks.sliding_window_view(np.concatenate([blocks[1:], np.zeros(size, np.uint64)]), size)[::step]
    same = after == blocks[::step, None]
    first = same.argmax(axis=1)
    seen = np.flatnonzero(same[np.arange(len(same)), first] & (first + 1 > size // 2))
    return seen, first[seen] + 1


def _ends(words: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Extend stretches to both sides, by less than ``reach`` words, as long as their period holds."""
    steps = np.arange(reach)
    left, right = start[:, None] - 1 - steps, end[:, None] + steps
    same_left = (left >= 0) & (words[left] == words[np.minimum(left + period[:, None], len(words) - 1)])
    same_right = (right < len(words)) & (words[np.minimum(right, len(words) - 1)] == words[right - period[:, None]])
    same_left[:, -1] = same_right[:, -1] = False
    return start - same_left.argmin(axis=1), end + same_right.argmin(axis=1)


def runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``start``, ``length`` and smallest ``period`` of all runs in an array of word hashes, as rows in
    this order by start, then period.

    Texts are parted by values that occur once; no text has more than ``longest`` words.
    """
    found = [np.empty((0, 3), np.int64)]
    blocks, size = words, 1
    while 2 * size < longest and len(blocks):
        step = max(size // 2, 1)
        catcher, period = _caught(blocks, size)
        # The first and last of each row of neighbours with one period.
        joined = (np.diff(catcher) == 1) & (np.diff(period) == 0)
        opens, closes = np.flatnonzero(~np.append(False, joined)[: len(catcher)]), np.flatnonzero(~np.append(joined, False)[: len(catcher)])
        period = period[opens]
        start, end = catcher[opens] * step, catcher[closes] * step + size + period
        needed = np.maximum(MIN_PERIODS * period, MIN_WORDS)
        near = end - start + 2 * step >= needed
        if near.any():
            start, end = _ends(words, start[near], end[near], period[near], step)
            whole = end - start >= needed[near]
            found.append(np.stack([start, end - start, period[near]], axis=1)[whole])
        # Hashes of twice as many words, from those of two neighbouring blocks.
        blocks = mix(blocks[:-size] * np.uint64(3) + blocks[size:]) if len(blocks) > size else blocks[:0]
        size *= 2
    rows = np.concatenate(found)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _collapsed(words: list[bytes], repeated: np.ndarray) -> bytes:
    return b" ".join(word for word, drop in zip(words, repeated.tolist(), strict=True) if not drop) if repeated.any() else b" ".join(words)


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repeats."""
    split = [(text or b"").split() for text in texts.cast(pa.binary()).to_pylist()]
    counts = np.array([len(words) for words in split])
    offsets = np.concatenate([[0], np.cumsum(counts + 1)])  # one more, to part the texts
    hashes = np.empty(offsets[-1], np.int64)
    inside = np.ones(len(hashes), bool)
    inside[offsets[1:] - 1] = False
    hashes[inside] = np.fromiter(map(hash, chain.from_iterable(split)), np.int64, int(counts.sum()))
    hashes[~inside] = mix(np.arange(1, len(split) + 1).astype(np.uint64)).view(np.int64)
    found = runs(hashes.view(np.uint64), int(counts.max(initial=0)))
    start, length, period = found.T
    change = np.bincount(start + period, minlength=len(hashes) + 1) - np.bincount(start + length, minlength=len(hashes) + 1)
    repeated = np.cumsum(change) > 0
    collapsed = [_collapsed(words, repeated[at : at + len(words)]) for words, at in zip(split, offsets.tolist(), strict=False)]
    bounds = np.searchsorted(start, offsets)
    of_text = np.repeat(offsets[:-1], np.diff(bounds))
    rows = pa.StructArray.from_arrays([pa.array(start - of_text), pa.array(length), pa.array(period)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows), pa.array(collapsed, pa.binary())


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``runs`` and the ``collapsed`` text without what they repeat.

    Words stand between ASCII white space and are compared exactly. A run is a longest stretch of words
    with its smallest period (words that far apart are equal), of at least 6 words and 4 periods. Runs
    are listed by start, then period, and may overlap. The collapsed text keeps each run's first period
    and joins words by one space. Null and empty texts have no runs and an empty collapsed text. One row
    for each row of ``docs``.
    """
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(map(chunks, batches)):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_search(part.column("text"))], ["doc_id", "runs", "collapsed"])

    texts = docs.select("doc_id", F.col("text").cast("string"))
    found = map_batches(texts, searched, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, runs array<{RUN}>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def summarised(found: DataFrame) -> DataFrame:
    """One row per document: ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` of its
    longest run (of equally long ones the first, then that of the smallest period; null without runs);
    and digests of the list of runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("short"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), (r["period"].cast("string")))), "\n")
    ended = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), "longest.length",
                    (-F.col("longest.short")).alias("period"), F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
                    F.sha2(ended, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
