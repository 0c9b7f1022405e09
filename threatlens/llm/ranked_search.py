"""Ranked search for the documents that share the most telling terms with each of a set of queries.

Documents are reduced to the terms that some query has, ordered from the most to the least frequent.
In this order many documents begin alike, so they form a tree: a node is a run of documents with the
same first terms. Its greatest term frequencies and its shortest document bound the score of everything
below it. All queries descend together, and each leaves a branch that can't beat its results so far.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threatlens.llm.storage import map_batches, written
from threatlens.llm.words import chunks

QUERIES_AT_ONCE = 10_000
"""Queries are answered in blocks of about this many, each by one pass over the documents."""
LEAF_DOCUMENTS = 32
"""Branches of at most this many documents are scored document by document."""

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))
"""Each byte as it stands in a term: A-Z as a-z, other ASCII signs as blanks."""


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: longest runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or b"").translate(_LETTERS).split()


def weight(documents: int, holding: int) -> int:
    """How telling a term is that ``holding`` of all documents have, in thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


@dataclass
class Queries:
    """Queries as flat lists of terms: query i has ``terms[starts[i]:starts[i + 1]]``, each term once with
    its weight times its occurrences. ``number`` is the place of each query in the whole block."""

    number: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def scores(self, worth: np.ndarray) -> np.ndarray:
        """Each query's sum over its terms, of which ``worth`` gives the value of one occurrence."""
        return np.add.reduceat(self.weights * worth[self.terms], self.starts[:-1])

    def only(self, kept: np.ndarray) -> Queries:
        sizes = np.diff(self.starts)
        flat = np.repeat(kept, sizes)
        return Queries(self.number[kept], np.concatenate([[0], np.cumsum(sizes[kept])]), self.terms[flat], self.weights[flat])


class Results:
    """The best documents of each query so far."""

    def __init__(self, queries: int, best: int):
        self.best = best
        self.heaps: list[list] = [[] for _ in range(queries)]
        self.least = np.ones(queries, np.int64)
        """The score a document needs to come in (with an equal one, its id decides)."""

    def offer(self, queries: np.ndarray, scores: np.ndarray, doc_id: int | None) -> None:
        order = -math.inf if doc_id is None else -doc_id
        for query, score in zip(queries.tolist(), scores.tolist(), strict=True):
            heap = self.heaps[query]
            if len(heap) < self.best:
                heapq.heappush(heap, (score, order))
            else:
                heapq.heappushpop(heap, (score, order))
            if len(heap) == self.best:
                self.least[query] = heap[0][0]


class Tree:
    """A batch of documents in the order of their terms, which makes every subtree a run of them."""

    def __init__(self, doc_ids: list, lengths: np.ndarray, offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        row = np.repeat(np.arange(len(doc_ids)), np.diff(offsets))
        inner = np.lexsort((terms, row))
        terms, counts = terms[inner], counts[inner]
        paths = terms.astype(">u4").tobytes()
        bounds = (offsets * 4).tolist()
        order = np.array(sorted(range(len(doc_ids)), key=lambda i: paths[bounds[i] : bounds[i + 1]]), np.int64)
        sizes = np.diff(offsets)[order]
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(self.offsets[-1]) + np.repeat(offsets[:-1][order] - self.offsets[:-1], sizes)
        self.doc_ids = [doc_ids[i] for i in order.tolist()]
        self.terms, self.counts, self.lengths = terms[at], counts[at], lengths[order]
        self.worth = _worth(self.counts, np.repeat(self.lengths, sizes))
        self.dense = np.zeros(n_terms, np.int64)

    def _bounds(self, low: int, high: int, queries: Queries) -> np.ndarray:
        """What no document of [low, high) can exceed."""
        part = slice(self.offsets[low], self.offsets[high])
        found = self.terms[part]
        np.maximum.at(self.dense, found, self.counts[part])
        self.dense[found] = _worth(self.dense[found], self.lengths[low:high].min())
        bounds = queries.scores(self.dense)
        self.dense[found] = 0
        return bounds

    def _children(self, low: int, high: int, depth: int) -> tuple[list[tuple[int, int]], int]:
        """The branches below the first ``depth`` terms, small neighbours together, and their depth."""
        ends = self.offsets[low + 1 : high + 1]
        while True:  # follow a path without branches
            at = self.offsets[low:high] + depth
            following = np.where(at < ends, self.terms[np.minimum(at, len(self.terms) - 1)], -1)
            if following[0] != following[-1] or following[0] < 0:
                break
            depth += 1
        edges = [low, *(np.flatnonzero(np.diff(following)) + low + 1).tolist(), high]
        if following[0] == following[-1]:  # documents with the same terms
            edges = [*range(low, high, LEAF_DOCUMENTS), high]
        branches = [(edges[0], edges[1])]
        for start, end in zip(edges[1:], edges[2:], strict=False):
            if end - branches[-1][0] <= LEAF_DOCUMENTS:
                branches[-1] = (branches[-1][0], end)
            else:
                branches.append((start, end))
        return branches, depth

    def search(self, queries: Queries, results: Results) -> None:
        """Visit the tree depth first with all queries that a branch may still serve."""
        stack = [(0, len(self.doc_ids), 0, queries)] if self.doc_ids else []
        while stack:
            low, high, depth, queries = stack.pop()
            queries = queries.only(self._bounds(low, high, queries) >= results.least[queries.number])
            if not len(queries.number):
                continue
            if high - low > LEAF_DOCUMENTS:
                branches, depth = self._children(low, high, depth)
                stack += [(*branch, depth, queries) for branch in reversed(branches)]
                continue
            for i in range(low, high):
                part = slice(self.offsets[i], self.offsets[i + 1])
                self.dense[self.terms[part]] = self.worth[part]
                scores = queries.scores(self.dense)
                self.dense[self.terms[part]] = 0
                good = scores >= results.least[queries.number]
                if good.any():
                    results.offer(queries.number[good], scores[good], self.doc_ids[i])


def _worth(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term's occurrences count in documents of such a (relative) length."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * lengths)


def _restricted(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, ``n_terms``, and the numbers and occurrences of the terms in the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        known = number.keys()
        for batch in batches:
            for part in chunks(batch):
                sizes, found = [], []
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    words = terms(text)
                    counted = Counter(words)
                    sizes.append(len(words))
                    found.append([(number[term], counted[term]) for term in counted.keys() & known])
                offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                flat = np.array([pair for pairs in found for pair in pairs], np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(flat[:, 0])),
                     pa.ListArray.from_arrays(offsets, pa.array(flat[:, 1]))], ["doc_id", "n_terms", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(texts, reduced, "doc_id long, n_terms long, terms array<long>, counts array<long>").where("n_terms > 0")


def _best(found: DataFrame, best: int, *group: str) -> DataFrame:
    """The best rows of each group, ranked; the lower id wins between equal scores."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _answers(docs: DataFrame, asked: list[Counter], best: int) -> DataFrame:
    """``query`` (its place in ``asked``), ``doc_id`` and ``score``: each task's best documents."""
    vocabulary = sorted(set().union(*asked))
    vectors = written(_restricted(docs, vocabulary), "term-vectors")
    total = vectors.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(1)).alias("terms")).first()
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row a term of the queries
    frequent = sorted(held, key=lambda term: (-held[term], term))
    place = np.full(len(vocabulary), -1, np.int64)
    place[frequent] = np.arange(len(frequent))
    worth = {vocabulary[term]: (int(place[term]), weight(total["documents"], held[term])) for term in held}
    flat = [[(worth[term][0], worth[term][1] * times) for term, times in query.items() if term in worth] for query in asked]
    number = np.array([i for i, query in enumerate(flat) if query], np.int64)
    pairs = np.array([pair for query in flat for pair in query], np.int64).reshape(-1, 2)
    starts = np.cumsum([0, *(len(query) for query in flat if query)])
    shared = docs.sparkSession.sparkContext.broadcast((Queries(number, starts, pairs[:, 0], pairs[:, 1]), place))
    documents, all_terms, asked_for, n_terms = total["documents"], total["terms"], len(asked), len(frequent)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, place = shared.value
        results = Results(asked_for, best)
        for batch in batches:
            lengths = 75 + 25 * batch.column("n_terms").to_numpy() * documents // all_terms
            offsets = np.concatenate([[0], np.cumsum(batch.column("terms").value_lengths().to_numpy())]).astype(np.int64)
            tree = Tree(batch.column("doc_id").to_pylist(), lengths, offsets, place[batch.column("terms").flatten().to_numpy()],
                        batch.column("counts").flatten().to_numpy(), n_terms)
            if len(queries.number):
                tree.search(queries, results)
        rows = [(query, None if order == -math.inf else -order, score) for query, heap in enumerate(results.heaps) for score, order in heap]
        columns = zip(*rows, strict=True) if rows else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(list(column), pa.int64()) for column in columns], ["query", "doc_id", "score"])

    return map_batches(vectors.where(F.size("terms") > 0), searched, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents of each query: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``queries`` has ``item_id`` and ``text``, ``docs`` ``doc_id`` (a whole number) and ``text``. A term
    counts more the fewer documents have it and the oftener it occurs in a short document; a query's
    repeated terms count each time. Only scores above 0 are listed, so a query without terms, or with
    none that a document has, gets no row. Of equal scores the lower id comes first, null last. Null
    texts have no terms. Rows of ``docs`` that repeat an id each count as a document; different texts of
    one ``item_id`` (null included) make one query, equal ones count once.
    """
    spark = docs.sparkSession
    texts = queries.select("item_id", F.col("text").cast("string")).where("text is not null").distinct()
    parts = max(math.ceil(texts.select("item_id").distinct().count() / QUERIES_AT_ONCE), 1)
    answers = []
    for part in range(parts):
        asked: dict = {}
        for row in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect():
            asked.setdefault(row["item_id"], Counter()).update(terms(row["text"].encode()))
        ids = spark.createDataFrame(list(enumerate(asked)), f"query long, item_id {texts.schema['item_id'].dataType.simpleString()}")
        # Ranked in 64 parts first, so that no task gets the results of all others.
        found = _best(_answers(docs, list(asked.values()), best).withColumn("part", F.spark_partition_id() % 64), best, "query", "part")
        answers.append(_best(found, best, "query").join(ids, "query").select("item_id", F.col("rank").cast("int"), "doc_id", "score"))
    return reduce(DataFrame.unionByName, answers)
