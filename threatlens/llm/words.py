"""Word and shingle hashes of whole texts, computed on Arrow buffers without a loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. A word's hash is a polynomial over its bytes, so that one running sum
over a batch gives the hash of every word in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
"""Texts are hashed in chunks of about this many bytes (a longer text is a chunk of its own)."""

WORD_RUNS = np.ones(256, np.uint8)
"""Kind of each byte when words are whatever stands between white space (kind 0)."""
WORD_RUNS[[0x20, *range(0x09, 0x0E)]] = 0

KIND_RUNS = WORD_RUNS * 3
"""Kind of each byte when letters (1), digits (2) and other signs (3) make words of their own."""
KIND_RUNS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = 1
KIND_RUNS[ord("0") : ord("9") + 1] = 2

_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Words of several texts: hash and byte span (from the start of its text) of each, and for
    text i its words [offsets[i], offsets[i + 1])."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    kinds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


def _power(base: int, count: int) -> np.ndarray:
    if len(_powers.get(base, ())) < count:
        steps = np.full(max(count, CHUNK_BYTES + 2), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of rows whose texts add up to about CHUNK_BYTES."""
    sizes = np.diff(text_buffers(batch.column(column))[1])
    part = np.cumsum(sizes) // CHUNK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offset of each; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)


def words(texts: pa.Array, kinds: np.ndarray = WORD_RUNS) -> Words:
    """Hash every word of every text: each longest run of bytes of one kind other than 0."""
    data, offsets = text_buffers(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64), none)
    kind = kinds[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    starts = np.flatnonzero(change[:-1] & (kind > 0))
    ends = np.flatnonzero(change[1:] & (kind > 0)) + 1
    hashes = span_hashes(data, starts, ends)
    of_text = np.searchsorted(starts, offsets)
    origin = np.repeat(offsets[:-1], np.diff(of_text))
    return Words(hashes, starts - origin, ends - origin, of_text, kind[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> np.ndarray:
    """Hash the bytes [start, end) of each span, A-Z as a-z; several arrays of ends share the sums."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=total[1:])
    back = _power(_BASE_INVERSE, len(data) + 1)[starts]
    found = [mix((total[end] - total[starts]) * back) for end in ends]
    return found[0] if len(found) == 1 else np.stack(found)


def shingles(of: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `length` words of each text, in order, and the offsets of each text's.

    A text with fewer words (but at least one) has its whole sequence as its only shingle.
    """
    count = np.diff(of.offsets)
    number = np.where(count >= length, count - length + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(number)])
    at = np.arange(offsets[-1]) + np.repeat(of.offsets[:-1] - offsets[:-1], number)
    padded = np.concatenate([of.hashes, np.zeros(length, np.uint64)])
    value = padded[at]
    short = np.flatnonzero((count > 0) & (count < length))
    short_at, short_count = of.offsets[:-1][short], count[short]
    short_value = padded[short_at]
    for j in range(1, length):
        value = value * _STEP + padded[at + j]
        inside = j < short_count
        short_value = np.where(inside, short_value * _STEP + padded[short_at + j], short_value)
    value[offsets[:-1][short]] = short_value + short_count.astype(np.uint64)
    return mix(value), offsets
