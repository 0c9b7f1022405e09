"""Text quality: logistic regression on hashed word n-grams, trained with FTRL updates.

Words are runs of letters, of digits or of other signs. A text is described by the share that each
of its n-grams has in it, so its score is one sparse dot product whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.storage import map_batches
from threatlens.llm.words import KIND_RUNS, chunks, mix, words

BITS = 18
LONGEST = 2
_REPEAT = np.uint64(0x5851F42D4C957F2D)
TRAINING_ROWS = 8_000
"""At most this many labelled documents are learned from: those whose id has the smallest hash."""
EPOCHS = 6
ALPHA, BETA, L1, L2 = 1.0, 1.0, 1e-4, 1e-3
SCALE = 20.0


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all n-grams of each text, and the offsets of each text's."""
    of = words(texts, KIND_RUNS)
    count = np.diff(of.offsets)
    last = np.repeat(of.offsets[1:], count)
    slots = np.empty((len(of.hashes), LONGEST), np.int64)
    value = of.hashes
    for n in range(LONGEST):
        if n:
            # An n-gram that would pass the end of its text counts the end as a word of its own.
            follow = np.append(of.hashes, np.zeros(n, np.uint64))[np.arange(n, len(of.hashes) + n)]
            follow[np.arange(len(value)) + n >= last] = 0
            value = mix(value + follow * np.uint64(2 * n + 1))
            value[follow == of.hashes] = _REPEAT  # the same n-gram whatever the repeated word is
        slots[:, n] = value >> np.uint64(64 - BITS)
    return slots.reshape(-1), of.offsets * LONGEST


def _means(weights: np.ndarray, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights[slots], dtype=np.float64)])
    return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn weights from the texts of labelled documents; the last weight is the bias.

    ``labels`` has ``doc_id`` and a 0/1 label; rows without an id or with another label are passed
    over. With no labelled text, all weights are 0 and every text scores 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = (known.select("doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("at"))
              .orderBy("at", "label").limit(rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "at")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for part in chunks(batch):
                slots, offsets = _slots(part.column("text"))
                for i, (at, y) in enumerate(zip(part.column("at").to_pylist(), part.column("label").to_pylist(), strict=True)):
                    own, times = np.unique(slots[offsets[i] : offsets[i + 1]], return_counts=True)
                    shares = SCALE * times / max(times.sum(), 1)
                    examples.append((at, y, own.astype(np.int32), shares.astype(np.float32)))
        yield pa.RecordBatch.from_pydict({"weights": [_ftrl(sorted(examples, key=lambda e: e[:2])).tobytes()]})

    found = map_batches(sample.repartition(1), learn, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], np.float64) if found else np.zeros((1 << BITS) + 1)


def _ftrl(examples: list[tuple[int, int, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Follow the regularised leader, one example at a time, in a new order each epoch."""
    bias = 1 << BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)
    order = np.random.default_rng(3)

    def weight(at: np.ndarray) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - L1, 0)
        return -np.sign(z[at]) * pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            _, y, slots, values = examples[i]
            at, x = np.append(slots, bias), np.append(values, 1.0)
            w = weight(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return weight(np.arange(bias + 1))


def _chances(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    margin = SCALE * _means(weights[:-1], *_slots(texts)) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and the chance (0 to 1) that its text is good; null counts as empty text.

    One row for each row of ``docs``; only ``doc_id`` and ``text`` are read.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                chance = pa.array(_chances(part.column("text"), model.value))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), chance], ["doc_id", "score"])

    ids = docs.select("doc_id", F.col("text").cast("string"))
    return map_batches(ids, scored, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores ``least`` or more."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                yield part.filter(pa.array(_chances(part.column("text"), model.value) >= least))

    return map_batches(docs, kept, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema))
