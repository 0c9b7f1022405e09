"""Byte-level byte-pair encoding by recursive queries, and decoding by ordered aggregation.

Each task keeps a DuckDB database with the merge table. The words of its texts stand there as rows
of (position, token); a recursive query joins neighbours with the merge table and contracts each
word's leftmost pair of least rank, until no word has a pair left. A query needs a round for each
merge of a word, so the few very long words are merged by a priority queue instead.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.storage import map_batches, read_file
from threatlens.llm.words import chunks, mix

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""Splits a text into the words that are encoded separately."""

WORDS_AT_ONCE = 20_000
BYTES_AT_ONCE = 1 << 20
TOKENS_AT_ONCE = 1 << 20
"""Texts are decoded in runs of about this many tokens (a longer text is a run of its own)."""
LONG_WORD = 400
"""Words of more bytes than this are merged by :func:`merge_long_word`."""
KNOWN_WORDS = 400_000
"""A task remembers the tokens of at most this many words."""

ENCODE = """
WITH RECURSIVE steps(key, id, live) AS (
  SELECT key, id, true FROM start
  UNION ALL
  SELECT CASE WHEN s.key > best.at THEN s.key - 1 ELSE s.key END,
         CASE WHEN s.key = best.at THEN best.merged ELSE s.id END,
         best.at IS NOT NULL
  FROM steps s
  LEFT JOIN (
    SELECT a.key >> 32 AS word, min(m.id) AS merged,
           arg_min(a.key, m.id::BIGINT << 32 | (a.key & 4294967295)) AS at
    FROM steps a
    JOIN steps b ON b.key = a.key + 1
    JOIN merges m ON m.pair = a.id::BIGINT << 32 | b.id
    WHERE a.live
    GROUP BY 1
  ) best ON best.word = s.key >> 32
  WHERE s.live AND (best.at IS NULL OR s.key <> best.at + 1)
)
SELECT key >> 32 AS word, id FROM steps WHERE NOT live ORDER BY key
"""
"""A key holds the word's number in its upper and the token's position in its lower 32 bits."""

DECODE = """
SELECT unhex(string_agg(v.bytes, '' ORDER BY t.key)) AS bytes
FROM tokens t JOIN vocabulary v USING (id)
GROUP BY t.key >> 32
ORDER BY t.key >> 32
"""


def _keys(lengths: np.ndarray) -> np.ndarray:
    number = np.repeat(np.arange(len(lengths), dtype=np.int64), lengths)
    return number << 32 | np.arange(len(number)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of a word of any length: its leftmost pair of least rank is merged until none is left."""
    ends = [*range(1, len(word) + 1), 0]
    """Where the token ends that begins at each byte; 0 if none does."""
    starts = [0, *range(len(word))]
    """Where the token begins that ends before each byte."""
    pairs = [(ranks[word[i : i + 2]], i, i + 1, i + 2) for i in range(len(word) - 1) if word[i : i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, start, middle, end = heapq.heappop(pairs)
        if ends[start] != middle or ends[middle] != end:
            continue  # one of the two was merged with another token
        ends[start], ends[middle], starts[end] = end, 0, start
        for a, b, c in ((starts[start], start, end), (start, end, ends[end])):
            rank = ranks.get(word[a:c]) if a < b < c else None
            if rank is not None:
                heapq.heappush(pairs, (rank, a, b, c))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class Codec:
    """Merge table and vocabulary of one rank file, and the words met so far."""

    def __init__(self, ranks_file: bytes):
        lines = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        pairs = [(self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank) for token, rank in self.ranks.items()
                 for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks]
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._fill("merges", pair=pa.array([p for p, _ in pairs], pa.int64()), id=pa.array([r for _, r in pairs], pa.int32()))
        self._fill("vocabulary", id=pa.array(list(self.ranks.values()), pa.int32()), bytes=pa.array([t.hex() for t in self.ranks]))
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.opens_word = np.zeros(max(self.ranks.values()) + 1, bool)
        self.opens_word[[rank for token, rank in self.ranks.items() if token[:1].isspace()]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        """Number of each word met; word i has the tokens ids[bounds[i]:bounds[i + 1]]."""
        self.ids = np.empty(0, np.int32)
        self.bounds = np.zeros(1, np.int64)

    def _remember(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])

    def _fill(self, name: str, **columns: pa.Array) -> None:
        self.database.register("rows", pa.table(columns))
        self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")
        self.database.unregister("rows")

    def _learn(self, words: list[str]) -> None:
        """Find the tokens of words that are no single token."""
        raw = [word.encode() for word in words]
        long = [i for i, r in enumerate(raw) if len(r) > LONG_WORD]
        if long:
            found = [merge_long_word(raw[i], self.ranks) for i in long]
            self._remember([words[i] for i in long], np.array(list(chain.from_iterable(found)), np.int32), np.array([len(f) for f in found]))
            words, raw = ([x for x, r in zip(of, raw, strict=True) if len(r) <= LONG_WORD] for of in (words, list(raw)))
        sizes = np.cumsum([len(r) for r in raw])
        start = 0
        while start < len(raw):
            done = sizes[start - 1] if start else 0
            end = min(start + WORDS_AT_ONCE, max(int(np.searchsorted(sizes, done + BYTES_AT_ONCE)), start + 1))
            part = raw[start:end]
            self.database.register("start", pa.table({
                "key": _keys(np.array([len(r) for r in part])), "id": self.single[np.frombuffer(b"".join(part), np.uint8)]}))
            found = self.database.sql(ENCODE).to_arrow_table()
            lengths = np.bincount(found["word"].to_numpy(), minlength=len(part))
            self._remember(words[start:end], found["id"].to_numpy(), lengths)
            start = end

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offset of each text's."""
        split = [PATTERN.findall(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        fresh = {word: self.ranks.get(word.encode()) for word in set(chain.from_iterable(split)).difference(self.known)}
        single = [word for word, rank in fresh.items() if rank is not None]
        self._remember(single, np.array([fresh[word] for word in single], np.int32), np.ones(len(single), np.int64))
        self._learn([word for word, rank in fresh.items() if rank is None])
        ends = np.cumsum([0, *map(len, split)])
        number = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, ends[-1])
        start = self.bounds[number]
        offsets = np.concatenate([[0], np.cumsum(self.bounds[number + 1] - start)])
        at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], np.diff(offsets))
        return self.ids[at], offsets[ends]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Bytes of each run ids[offsets[i]:offsets[i + 1]].

        Runs are cut where a token begins with white space, and equal pieces are decoded once.
        """
        if not len(ids):
            return pa.array([b""] * (len(offsets) - 1), pa.binary())
        opens = self.opens_word[ids]
        opens[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(opens)
        lengths = np.diff(np.append(starts, len(ids)))
        place = mix(np.arange(int(lengths.max())).astype(np.uint64) + np.uint64(1))
        total = np.concatenate([[np.uint64(0)], np.cumsum(
            mix(ids.astype(np.uint64) + place[np.arange(len(ids)) - np.repeat(starts, lengths)]), dtype=np.uint64)])
        _, first, piece = np.unique(total[starts + lengths] - total[starts], return_index=True, return_inverse=True)
        keys = _keys(lengths[first])
        at = (keys & 0xFFFFFFFF) + np.repeat(starts[first], lengths[first])
        self.database.register("tokens", pa.table({"key": keys, "id": ids[at]}))
        pieces = self.database.sql(DECODE).to_arrow_table()["bytes"].combine_chunks().cast(pa.large_binary())
        laid = pieces.take(pa.array(piece))
        cuts = np.frombuffer(laid.buffers()[1], np.int64)[np.searchsorted(starts, offsets)]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), laid.buffers()[2]]).cast(pa.binary())


PATTERN = regex.compile(SPLIT)


@contextmanager
def _codec(ranks_file: bytes) -> Iterator[Codec]:
    """A codec for one task; its memory is free again when the task ends."""
    codec = Codec(ranks_file)
    yield codec
    codec.database.close()
    codec._forget()


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of its text; null counts as empty text and has none.

    ``ranks_path`` names a file of base64 tokens and their ranks. One row for each row of ``docs``.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_file(ranks_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _codec(ranks.value) as codec:
            for part in chain.from_iterable(map(chunks, batches)):
                found, offsets = codec.encode(part.column("text").fill_null("").to_pylist())
                ids = pa.ListArray.from_arrays(offsets.astype(np.int32), found)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    texts = docs.select("doc_id", F.col("text").cast("string"))
    return map_batches(texts, encoded, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = batch.column("ids").value_lengths().fill_null(0).to_numpy().astype(np.int64)
    edges = np.flatnonzero(np.diff(np.cumsum(lengths) // TOKENS_AT_ONCE, prepend=-1, append=-1))
    return (batch.slice(start, end - start) for start, end in zip(edges, edges[1:], strict=False))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """All columns of ``encoded`` and ``bytes``, what its ``ids`` stand for; null ids give none."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_file(ranks_path))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _codec(ranks.value) as codec:
            for part in chain.from_iterable(map(_runs, batches)):
                ids = part.column("ids")
                lengths = np.nan_to_num(ids.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                found = codec.decode(ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)]))
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "bytes"])

    kept = encoded.drop("bytes")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return map_batches(kept, decoded, f"{schema}, bytes binary")
