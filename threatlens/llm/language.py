"""Language of code-switched text: a linear-chain conditional random field over its words.

Every word of letters gets a language, given its own features (the word itself as a lexicon entry,
its first and last bytes, its byte trigrams) and learned chances of a change between neighbours. A
text's language is the one with the largest expected share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.storage import map_batches
from threatlens.llm.words import KIND_RUNS, chunks, span_hashes, text_buffers, words

BITS = 17
CHAIN = 64
"""Words are labelled in chains of this length; a text's last chain may be shorter."""
TRAINING_ROWS = 1_000
"""At most this many documents are learned from: those whose id has the smallest hash."""
EPOCHS = 25
STEP = 0.5
UNKNOWN = "und"


@dataclass
class Model:
    """Languages in order, a weight for each feature slot and language, and log change weights."""

    languages: list[str]
    weights: np.ndarray
    changes: np.ndarray


@dataclass
class _Features:
    fixed: np.ndarray  # words x 5 slots
    grams: np.ndarray  # slots of all byte trigrams, word after word
    first: np.ndarray  # where each word's trigrams begin in grams, and the end of the last
    offsets: np.ndarray  # where each text's words begin, and the end of the last


def _features(texts: pa.Array) -> _Features:
    data, begins = text_buffers(texts)
    of = words(texts, KIND_RUNS)
    letters = of.kinds == 1
    count = np.concatenate([[0], np.cumsum(letters)])[of.offsets]
    origin = np.repeat(begins[:-1], np.diff(of.offsets))[letters]
    starts, ends = of.starts[letters] + origin, of.ends[letters] + origin
    if not len(starts):
        return _Features(np.empty((0, 5), np.int64), np.empty(0, np.int64), np.zeros(1, np.int64), count)
    heads = span_hashes(data, starts, np.minimum(starts + 2, ends), np.minimum(starts + 3, ends))
    tails = [span_hashes(data, np.maximum(ends - n, starts), ends) for n in (2, 3)]
    slots = np.stack([of.hashes[letters], *heads, *tails], axis=1) + np.arange(5, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    number = np.maximum(ends - starts - 2, 0)
    first = np.concatenate([[0], np.cumsum(number)])
    at = np.arange(first[-1]) + np.repeat(starts - first[:-1], number)
    grams = span_hashes(data, at, at + 3) if len(at) else np.empty(0, np.uint64)
    shift = np.uint64(64 - BITS)
    return _Features((slots >> shift).astype(np.int64), (grams >> shift).astype(np.int64), first, count)


def _emissions(of: _Features, weights: np.ndarray) -> np.ndarray:
    found = weights[of.fixed[:, 0]]
    for column in range(1, of.fixed.shape[1]):
        found = found + weights[of.fixed[:, column]]
    total = np.zeros((len(of.grams) + 1, weights.shape[1]))
    np.cumsum(weights[of.grams], axis=0, out=total[1:])
    return found + total[of.first[1:]] - total[of.first[:-1]]


def _chains(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each chain as rows of CHAIN positions, and which of the positions are filled."""
    count = np.diff(offsets)
    number = -(-count // CHAIN)
    part = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    begin = np.repeat(offsets[:-1], number) + part * CHAIN
    length = np.minimum(np.repeat(offsets[1:], number) - begin, CHAIN)
    filled = np.arange(CHAIN) < length[:, None]
    return np.where(filled, begin[:, None] + np.arange(CHAIN), 0), filled


def _forward_backward(emissions: np.ndarray, changes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chance of each language, and the expected number of each change."""
    at, filled = _chains(offsets)
    power = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    change = np.exp(changes)
    languages = emissions.shape[1]
    forward = np.empty((CHAIN, len(at), languages))
    state = np.ones((len(at), languages))
    for t in range(CHAIN):
        state = (state @ change if t else state) * np.where(filled[:, t, None], power[at[:, t]], 1.0)
        state /= state.sum(axis=1, keepdims=True)
        forward[t] = state
    chances = np.zeros_like(emissions)
    expected = np.zeros_like(changes)
    back = np.ones((len(at), languages))
    for t in range(CHAIN - 1, -1, -1):
        both = forward[t] * back
        both /= both.sum(axis=1, keepdims=True)
        here = filled[:, t]
        chances[at[here, t]] = both[here]
        own = np.where(here[:, None], power[at[:, t]] * back, 1.0)  # past a chain's end nothing is known
        if t:
            pairs = forward[t - 1][here], own[here]
            weight = 1 / np.maximum(((pairs[0] @ change) * pairs[1]).sum(axis=1, keepdims=True), 1e-300)
            expected += change * ((pairs[0] * weight).T @ pairs[1])
            back = np.where(here[:, None], own @ change.T, 1.0)
            back /= back.sum(axis=1, keepdims=True)
    return chances, expected


def _fit(texts: pa.Array, labels: list[str]) -> Model:
    """Raise the likelihood of the labels by gradient steps over all words at once.

    The texts are read as one sequence, so that chains across their borders hold two languages.
    """
    languages = sorted(set(labels))
    of = _features(texts)
    truth = np.repeat([languages.index(x) for x in labels], np.diff(of.offsets))
    whole = np.array([0, len(truth)])
    weights, changes = np.zeros((1 << BITS, len(languages))), np.zeros((len(languages),) * 2)
    if not len(truth):
        return Model(languages, weights, changes)
    same_chain = np.arange(1, len(truth)) % CHAIN > 0
    seen = np.zeros_like(changes)
    np.add.at(seen, (truth[:-1][same_chain], truth[1:][same_chain]), 1)
    grown, grown_changes = np.full_like(weights, 1e-6), np.full_like(changes, 1e-6)
    of_gram = np.repeat(np.arange(len(truth)), np.diff(of.first))
    for _ in range(EPOCHS):
        chances, expected = _forward_backward(_emissions(of, weights), changes, whole)
        error = -chances
        error[np.arange(len(truth)), truth] += 1
        slope = np.stack([
            sum(np.bincount(of.fixed[:, j], error[:, k], len(weights)) for j in range(of.fixed.shape[1]))
            + np.bincount(of.grams, error[of_gram, k], len(weights)) for k in range(len(languages))], axis=1) / len(truth)
        slope -= 1e-7 * weights
        grown += slope**2
        weights += STEP * slope / np.sqrt(grown)
        slope = (seen - expected) / len(truth)
        grown_changes += slope**2
        changes += STEP * slope / np.sqrt(grown_changes)
    return Model(languages, weights, changes)


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without text or language are passed over."""
    chosen = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.xxhash64("doc_id").alias("at")).orderBy("at").limit(rows))
    ids = F.broadcast(chosen.distinct())
    sample = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang").join(ids, "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by([("at", "ascending"), ("lang", "ascending")])
        if table.num_rows:
            model = _fit(table.column("text").combine_chunks(), table.column("lang").to_pylist())
            yield pa.RecordBatch.from_pydict({
                "languages": [model.languages], "weights": [model.weights.tobytes()], "changes": [model.changes.tobytes()]})

    found = map_batches(sample.select("text", "lang", "at").repartition(1), learn,
                        "languages array<string>, weights binary, changes binary").collect()
    if not found:
        return Model([], np.zeros((1 << BITS, 0)), np.zeros((0, 0)))
    size = len(found[0]["languages"])
    return Model(list(found[0]["languages"]), np.frombuffer(found[0]["weights"]).reshape(-1, size),
                 np.frombuffer(found[0]["changes"]).reshape(size, size))


def _lettered(texts: pa.Array) -> np.ndarray:
    """Which texts hold a letter of any script."""
    data, offsets = text_buffers(texts)
    folded = data | 0x20
    found = np.concatenate([[0], np.cumsum((folded >= ord("a")) & (folded <= ord("z")))])
    has = found[offsets[1:]] > found[offsets[:-1]]
    for i in np.flatnonzero(~has & (np.diff(offsets) > 0)):
        has[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return has


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (expected share of the text's words, 0 to 1).

    One row for each row of ``docs``; only ``doc_id`` and ``text`` are read. A text that is null or
    has no letters gets ``und`` and score 0, and so does every text when no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights.astype(np.float32), model.changes))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, changes = shared.value
        for batch in batches:
            for part in chunks(batch):
                texts = part.column("text")
                score, name = np.zeros(len(texts)), np.full(len(texts), UNKNOWN, object)
                if languages:
                    of = _features(texts)
                    chances, _ = _forward_backward(_emissions(of, weights), changes, of.offsets) if len(of.fixed) else (np.zeros((0, len(languages))), 0)
                    total = np.zeros((len(chances) + 1, len(languages)))
                    np.cumsum(chances, axis=0, out=total[1:])
                    share = (total[of.offsets[1:]] - total[of.offsets[:-1]]) / np.maximum(np.diff(of.offsets), 1)[:, None]
                    known = _lettered(texts)
                    score[known] = np.clip(share.max(axis=1)[known], 0, 1)
                    name[known] = np.array(languages, object)[share.argmax(axis=1)[known]]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(name, pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    ids = docs.select("doc_id", F.col("text").cast("string"))
    return map_batches(ids, predicted, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
