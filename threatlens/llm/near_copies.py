"""Near-duplicate documents from bottom-k sketches of one hash function.

A document is the set of its distinct word shingles, and its sketch the k smallest hashes in the
set. Lists of the documents that retain a value bring likely pairs together. One bit each of the least
values under MARKS other hash functions travels with the lists (b-bit minwise hashing, Li and König,
WWW 2010) and drops most pairs there; the sketch of a pair's union estimates how alike the others are;
groups of likely pairs are then compared on their full sets.
Equal sets are compared once, and groups of any size without writing out their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.llm.groups import connected
from threatlens.llm.storage import key_filter, map_batches, may_hold, recurring, written
from threatlens.llm.words import chunks, shingles, words
from threatlens.session import one_use

SKETCH = 64
SHARED = 0.53
"""Of the values in a sketch, pairs at 80 % similarity share this part at least, but for a chance
of about one in ten million."""
ESTIMATE = 0.55
"""Pairs with a lower estimate are dropped: five standard errors below 80 %."""
MARKS = 128
UNLIKE = 32
"""Pairs whose marks differ in more bits are dropped: at 80 % similarity 13 do on average, and more than
32 with a chance of less than one in a million."""
LIST = 32
"""Longer lists join the members of each group that marks connect to its first, instead of making all
pairs; the comparison on full sets then covers every pair of the group."""
LONG = 4096
"""Lists longer than this join all members to the first."""
SLOTS = 1 << 20
BLOCK = 1 << 22
"""Groups with more shingles than this are compared block by block, in tasks of their own."""


_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, MARKS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(part: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    return _split(*shingles(words(part.column("text")), length))


def _split(values: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    values = values.view(np.int64)
    return (np.unique(values[a:b]) for a, b in zip(at, at[1:], strict=False))


def _marks(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Two rows of 64 bits for each set: a bit of its least value under each of MARKS hash functions."""
    marks = np.zeros((MARKS // 64, len(at) - 1), np.uint64)
    filled = np.flatnonzero(np.diff(at))
    if len(filled):
        for i, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(values * factor, at[filled])
            marks[i // 64, filled] |= (least >> np.uint64(24) & np.uint64(1)) << np.uint64(i % 64)
    return marks.view(np.int64)


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).sum(axis=0, dtype=np.int64) <= UNLIKE  # of a negative number it counts other bits


def _firsts(marks: np.ndarray) -> np.ndarray:
    """For each member of a list the first one that alike marks lead to."""
    first, left = np.arange(marks.shape[1]), np.arange(marks.shape[1])
    while len(left):
        start, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = _alike(marks[:, left], marks[:, [queue.pop()]])
            if near.any():
                first[left[near]] = start
                queue += left[near].tolist()
                left = left[~near]
    return first


def sketches(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the whole set, ``sketch`` and marks."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                values, at = shingles(words(part.column("text")), length)
                sets = list(_split(values, at))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())), *map(pa.array, _marks(values, at))],
                    ["doc_id", "n_shingles", "digest", "sketch", "marks_a", "marks_b"])

    return map_batches(docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string")), sketched,
                       "doc_id long, n_shingles long, digest binary, sketch array<long>, marks_a long, marks_b long")


def _busy_slots(sketched: DataFrame) -> np.ndarray:
    """How many sketches hold a value of each slot, where it is far more than usual; else 0.

    Values are ordered by this table, so it need not be exact: it only moves common ones back.
    """
    slots = sketched.select(F.explode("sketch").alias("value")).groupBy(F.pmod("value", F.lit(SLOTS)).alias("slot")).count()
    table = np.zeros(SLOTS, np.int64)
    with one_use(sketched.sparkSession):
        usual = sketched.agg(F.coalesce(F.sum(F.size("sketch")), F.lit(0))).first()[0] / SLOTS
        rows = slots.where(F.col("count") > LIST + 2 * usual).toPandas()
    table[rows["slot"].to_numpy(np.int64)] = rows["count"]
    return table


Filter = tuple[Broadcast, Column]
"""A key filter and the key that it is asked for."""


def _rare_values(sketched: DataFrame, first: Filter | None = None, shared: bool = False) -> DataFrame:
    """The rarest values of each sketch, as many as two alike documents need to share one.

    With ``first``, of the sketches whose key it may hold; with ``shared``, only values that several have.
    All in one function, as each of several in a row would have a Python process of its own in every task.
    """
    context = sketched.sparkSession.sparkContext
    busy = context.broadcast(_busy_slots(_held(sketched, first) if first else sketched))
    held, key = first or (None, F.lit(0))
    carried = ["n_shingles", "doc_id", "marks_a", "marks_b"]

    def values_in(wanted: Broadcast | None) -> DataFrame:
        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if held is not None:
                    batch = batch.filter(pa.array(may_hold(held.value, batch.column("key").to_numpy())))
                size = batch.column("sketch").value_lengths().to_numpy().astype(np.int64)
                values = batch.column("sketch").flatten().to_numpy()
                row = np.repeat(np.arange(len(size)), size)
                order = np.lexsort((values, busy.value[np.mod(values, SLOTS)], row))
                place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                keep = order[place < np.repeat(size - np.ceil(SHARED * size).astype(np.int64) + 1, size)]
                if wanted is not None:
                    keep = keep[may_hold(wanted.value, values[keep])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(values[keep]), *(batch.column(c).take(pa.array(row[keep])) for c in carried)], ["value", *carried])

        return map_batches(sketched.select("sketch", *carried, key.alias("key")), chosen, ", ".join(f"{c} long" for c in ["value", *carried]))

    return values_in(context.broadcast(recurring(values_in(None), F.col("value"))) if shared else None)


def _held(rows: DataFrame, *filters: Filter) -> DataFrame:
    """Rows whose keys all of the key filters may hold."""
    tables, columns = zip(*filters, strict=True)
    keys = [f"key_{i}" for i in range(len(filters))]

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [may_hold(table.value, batch.column(key).to_numpy()) for table, key in zip(tables, keys, strict=True)]
            yield batch.filter(pa.array(np.logical_and.reduce(found))).drop_columns(keys)

    return map_batches(rows.withColumns(dict(zip(keys, columns, strict=True))), held, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema))


def _likely_pairs(listed: DataFrame, similar: int) -> DataFrame:
    """Pairs ``vid_a``, ``vid_b`` with alike marks from each value's list; ``long`` names those that join
    members of a long list to a first one."""
    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((5, 0), np.int64)
        head: tuple[int, int] | None = None  # value and first member of a long list that may go on
        for batch in _and_end(batches):
            rows = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns])], axis=1) if batch else kept
            found = []
            if head is not None:
                more = int(np.searchsorted(rows[0] != head[0], True)) if len(rows[0]) else 0
                found.append((np.full(more, head[1]), rows[2, :more], np.ones(more, bool)))
                head, rows = (head if more == rows.shape[1] else None), rows[:, more:]
            value, size, doc, marks = *rows[:3], rows[3:]
            first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else np.empty(0, np.int64)
            length = np.diff(np.append(first, len(value)))
            if batch and len(first):  # the last list may go on in the next batch
                if length[-1] > LONG:
                    head = int(value[-1]), int(doc[first[-1]])
                    kept = rows[:, :0]
                else:
                    kept = rows[:, first[-1] :]
                    value, size, doc, marks = *rows[:3, : first[-1]], rows[3:, : first[-1]]
                    first, length = first[:-1], length[:-1]
            else:
                kept = rows[:, :0]
            long = np.repeat(length > LIST, length)
            start = np.repeat(first, length)
            for at, members in zip(first.tolist(), length.tolist(), strict=True):
                if LIST < members <= LONG:
                    start[at : at + members] = at + _firsts(marks[:, at : at + members])
            found.append((doc[start[long]], doc[long], long[long]))
            for step in range(1, min(LIST, len(value))):
                pair = ~long[:-step] & (value[:-step] == value[step:]) & (100 * size[:-step] >= similar * size[step:])
                pair[pair] = _alike(marks[:, :-step][:, pair], marks[:, step:][:, pair])
                found.append((doc[:-step][pair], doc[step:][pair], long[:-step][pair]))
            a, b, mark = (np.concatenate(x) for x in zip(*found, strict=True))
            other = a != b
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(a, b)[other]), pa.array(np.maximum(a, b)[other]), pa.array(mark[other])], ["vid_a", "vid_b", "long"])

    return map_batches(listed.repartition("value").sortWithinPartitions("value", "n_shingles", "doc_id"), paired,
                       "vid_a long, vid_b long, long boolean").groupBy("vid_a", "vid_b").agg(F.max("long").alias("long"))


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _estimated(pairs: DataFrame, sketched: DataFrame, first: Filter) -> DataFrame:
    """Pairs whose union's sketch shows them alike enough; those of long lists stay as they are."""
    paired = pairs.where("not long").select(F.explode(F.array("vid_a", "vid_b")).alias("vid"))
    in_pairs = pairs.sparkSession.sparkContext.broadcast(key_filter(paired, F.xxhash64("vid")))
    # Few documents are in a pair; only their sketches are shuffled.
    of = _held(sketched.select("doc_id", "sketch", "digest"), first, (in_pairs, F.xxhash64("doc_id"))).drop("digest")
    both = (pairs.where("not long").join(of.toDF("vid_a", "a"), "vid_a").join(of.toDF("vid_b", "b"), "vid_b"))
    union = F.slice(F.array_sort(F.array_union("a", "b")), 1, SKETCH)
    alike = F.size(F.array_intersect(union, F.array_intersect("a", "b"))) / F.size(union)
    return both.where(alike >= ESTIMATE).select("vid_a", "vid_b").unionByName(pairs.where("long").select("vid_a", "vid_b"))


def link_sets(ids: np.ndarray, sets: list[np.ndarray], similar: int) -> list[tuple[int, int]]:
    """Least id of each linked group with each other member, by exact Jaccard similarity.

    Members that a group has reached are compared only with those that none has reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.cumsum(sizes) - sizes
    marked = np.zeros(int(codes.max()) + 1, np.int32)
    left, found = np.arange(len(sets)), []
    left_codes = codes
    while len(left):
        group, queue = [left[0]], [left[0]]
        fresh = True
        while queue:
            at = queue.pop()
            if fresh:
                left = left[~np.isin(left, group)]
                if not len(left):
                    break
                left_codes = np.concatenate([codes[begin[i] : begin[i] + sizes[i]] for i in left])
                left_begin = np.cumsum(sizes[left]) - sizes[left]
            own = codes[begin[at] : begin[at] + sizes[at]]
            marked[own] = 1
            shared = np.add.reduceat(marked[left_codes], left_begin)
            marked[own] = 0
            linked = left[100 * shared >= similar * (sizes[at] + sizes[left] - shared)].tolist()
            fresh = bool(linked)
            group += linked
            queue += linked
        left = left[~np.isin(left, group)]
        least = int(ids[group].min())
        found += [(least, int(i)) for i in ids[group] if i != least]
    return found


def _linked(docs: DataFrame, groups: DataFrame, length: int, similar: int) -> DataFrame:
    """Links ``vid_a``, ``vid_b`` that connect all documents of a group that are alike.

    ``groups`` has ``doc_id``, ``n_shingles`` and ``group``.
    """
    table = docs.sparkSession.sparkContext.broadcast(key_filter(groups, F.xxhash64("doc_id")))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(table.value, batch.column("key").to_numpy())))
            for part in chunks(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([s.tobytes() for s in _sets(part, length)], pa.binary())], ["doc_id", "shingles"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("doc_id").cast("long")).alias("key"))
    sets = map_batches(texts, full, "doc_id long, shingles binary")
    blocks = groups.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (groups.join(blocks, "group").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        sets: list[np.ndarray] = []
        now = None
        for batch in _and_end(batches):
            links = []
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True) if batch else [(None,) * 5]
            for group, low, high, doc, shingled in rows:
                if (group, low, high) != now:
                    if len(ids) > 1:
                        links += link_sets(np.array(ids), sets, similar)
                    ids, sets, now = [], [], (group, low, high)
                if shingled:
                    ids.append(doc)
                    sets.append(np.frombuffer(shingled, np.int64))
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["vid_a", "vid_b"])

    keys = ["group", "low", "high"]
    gathered = dealt.join(sets, "doc_id").select(*keys, "doc_id", "shingles").repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(gathered, compared, "vid_a long, vid_b long").distinct()


def near_copies(docs: DataFrame, length: int = 5, similar: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (least id that links lead to) and ``kept``.

    Documents are linked if their sets share ``similar`` percent of their union at least. Words are
    parted by white space and A-Z count as a-z. A text of fewer than ``length`` words is one
    shingle; null and blank texts have none and link with nothing. Ids are whole numbers; rows
    without one are left out, and rows that repeat an id count as one document.
    """
    sketched = written(sketches(docs, length), "sketches")
    classes = sketched.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    classes = written(classes, "equal-sets")
    # Few others pass this filter. They are equal to a first one, and so end in its group.
    table = docs.sparkSession.sparkContext.broadcast(key_filter(classes, F.xxhash64("digest", "first")))
    first = table, F.xxhash64("digest", "doc_id")
    # Most values are in one sketch only and bring no pair together.
    likely = written(_likely_pairs(_rare_values(sketched, first, shared=True), similar), "likely-pairs")
    groups = written(connected(written(_estimated(likely, sketched, first), "alike-pairs"))
                     .select(F.col("vid").alias("doc_id"), F.col("label").alias("group"))
                     .join(_held(sketched.select("doc_id", "n_shingles", "digest"), first).drop("digest"), "doc_id"), "groups")
    found = connected(written(_linked(docs, groups, length, similar), "links"))
    named = classes.join(found.toDF("first", "label"), "first", "left").select("digest", F.coalesce("label", "first").alias("component"))
    component = F.least(F.min(F.coalesce("component", "doc_id")), F.col("doc_id"))
    return (sketched.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
