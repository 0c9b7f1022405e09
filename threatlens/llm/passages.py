"""Repeated passages: long runs of words that a document shares with an earlier one, edits allowed.

Sampled groups of five words are seeds. Each seed joins its occurrences to the first document that has
it, and what this leaves open is joined by pairs of seeds, so work grows with the text and not with
the number of pairs of documents. The matches of two documents are
chained in order with a cost for gaps, and the chains are aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.storage import key_filter, map_batches, may_hold, recurring, written
from threatlens.llm.words import chunks, mix, words

PICKED = (0, 1, 2, 4, 7)
"""A seed is these five of eight words, so that single changed words leave some seeds whole."""
SEED = PICKED[-1] + 1
"""Seeds begin at every other word, chosen by the word's hash. Of passages of 50 words with ten
changed at random, 1 in 2,000 has no seed left; with every fifth changed, 1 in 300."""
NEAR = 16
"""Matches at the same offset up to this many words apart are one segment."""
PASSAGE = 50
GAP = 0.25
"""What each word skipped on either side takes from a chain's score, in matched words."""
FLANK = 64
"""Alignment looks this many words beyond a chain's ends, so one seed is enough for a passage."""

APART = 24, PASSAGE - SEED
"""Fewest and most words between two seeds that are looked up together."""

Segment = tuple[int, int, int]
"""Matched words: place in the document, place in the source, number."""


def seeds(docs: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``seed``, ``doc_id`` and word number ``at`` of the seeds of each text; with a key filter
    ``wanted``, of those that it may hold."""
    table = None if wanted is None else docs.sparkSession.sparkContext.broadcast(wanted)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                of = words(part.column("text"))
                count = max(len(of.hashes) - SEED + 1, 0)
                value = np.zeros(count, np.uint64)
                for offset in PICKED:
                    value = mix(value + of.hashes[offset : offset + count])
                size = np.diff(of.offsets)
                left = np.repeat(of.offsets[1:], size)[:count] - np.arange(count)
                keep = (of.hashes[:count] & np.uint64(1) == 0) & (left >= SEED) & (np.repeat(size, size)[:count] >= PASSAGE)
                if table is not None:
                    keep &= may_hold(table.value, value)
                at = np.flatnonzero(keep)
                row = np.repeat(np.arange(len(size)), size)[at]
                yield pa.RecordBatch.from_arrays([
                    pa.array(value[at].view(np.int64)), part.column("doc_id").take(pa.array(row)),
                    pa.array((at - of.offsets[row]).astype(np.int32))], ["seed", "doc_id", "at"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(texts, sampled, "seed long, doc_id long, at int")


def chains(matches: list[tuple[int, int]]) -> list[list[Segment]]:
    """Chain seed matches (place in document, place in source), given in order, by a Fenwick tree.

    Matches that go on without a gap are one segment. The tree holds, for each place in the source,
    the best score of a chain that ends before it; a chain starts anew where its gap costs more than
    it has scored.
    """
    segments: list[Segment] = []
    for at, source in matches:
        if segments:
            a, s, n = segments[-1]
            if at - a == source - s and at <= a + n + NEAR:
                segments[-1] = a, s, at - a + SEED
                continue
        segments.append((at, source, SEED))
    places = sorted({s + n for _, s, n in segments})
    rank = {place: i + 1 for i, place in enumerate(places)}
    tree = [(0.0, -1)] * (len(places) + 1)
    score, before = [0.0] * len(segments), [-1] * len(segments)
    waiting = sorted(range(len(segments)), key=lambda i: segments[i][0] + segments[i][2])
    ended = 0
    starts = [s for _, s, _ in segments]
    reach = np.searchsorted(places, starts, side="right").tolist()
    for i, (at, source, n) in enumerate(segments):
        while ended < len(waiting) and sum(segments[waiting[ended]][::2]) <= at and waiting[ended] < i:
            j = waiting[ended]
            a, s, m = segments[j]
            value, k = (score[j] + GAP * (a + m + s + m), j), rank[s + m]
            while k < len(tree):
                tree[k] = max(tree[k], value)
                k += k & -k
            ended += 1
        best, k = (0.0, -1), reach[i]
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - GAP * (at + source)
        score[i], before[i] = (n + gain, best[1]) if best[1] >= 0 and gain > 0 else (float(n), -1)
    found, used = [], [False] * len(segments)
    for i in sorted(range(len(segments)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(segments[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def bundles(found: list[list[Segment]]) -> Iterator[tuple[list[int], list[list[Segment]]]]:
    """Chains of two documents that overlap in both, as in runs of one word, with the words they
    span: begin and end in the document, begin and end in the source."""
    span, together = [0, 0, 0, 0], []
    for chain in sorted(found):
        (at, place, _), (last, last_place, n) = chain[0], chain[-1]
        if together and at < span[1] and place < span[3] and last_place + n > span[2]:
            span = [span[0], max(span[1], last + n), min(span[2], place), max(span[3], last_place + n)]
            together.append(chain)
        else:
            if together:
                yield span, together
            span, together = [at, last + n, place, last_place + n], [chain]
    if together:
        yield span, together


def joined(parts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (begin, end) with those that touch made one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(parts):
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(found[-1][1], end)
        else:
            found.append((start, end))
    return found


def _chained(shared: DataFrame) -> DataFrame:
    """``doc_id``, ``source_id``, the ``span`` of a bundle of chains, their ``segments`` in a row, and
    the ``sizes`` of the chains in segments."""
    def chain_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, matches = None, []
        for batch in _and_end(batches):
            found = []
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True) if batch else [(None,) * 4]
            for doc, source, at, source_at in rows:
                if (doc, source) != now:
                    found += [(*now, *b) for b in bundles(chains(matches))] if matches else []
                    now, matches = (doc, source), []
                if doc is not None:
                    matches.append((at, source_at))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([f[0] for f in found], pa.int64()), "source_id": pa.array([f[1] for f in found], pa.int64()),
                "span": pa.array([f[2] for f in found], pa.list_(pa.int32())),
                "segments": pa.array([[x for c in f[3] for s in c for x in s] for f in found], pa.list_(pa.int32())),
                "sizes": pa.array([[len(c) for c in f[3]] for f in found], pa.list_(pa.int32()))})

    keys = ["doc_id", "source_id"]
    return map_batches(shared.repartition(*keys).sortWithinPartitions(*keys, "at", "source_at"), chain_documents,
                       "doc_id long, source_id long, span array<int>, segments array<int>, sizes array<int>")


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def alike(match: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Spans of `least` words or more of which four in five match, the longest first.

    Ends that match in less than one word of three are left off; what stands beside a span is
    searched on its own.
    """
    found, left = [], [(0, len(match))]
    while left:
        begin, end = left.pop()
        if end - begin < least:
            continue
        score = np.concatenate([[0], np.cumsum(np.where(match[begin:end], 1, -4))])
        ahead = np.maximum.accumulate(score[::-1])
        furthest = len(score) - 1 - np.searchsorted(ahead, score)
        first = int((furthest - np.arange(len(score))).argmax())
        last = int(furthest[first])
        if last - first < least:
            continue
        dense = np.concatenate([[0], np.cumsum(np.where(match[begin + first : begin + last], 2, -1))])
        stop = len(dense) - 1 - int(dense[::-1].argmax())
        start = int(dense[: stop + 1].argmin())
        start, stop = begin + first + start, begin + first + stop
        if stop - start >= least:
            found.append((start, stop))
        left += [(begin, start), (stop, end)]
    return found


def align(text: np.ndarray, source: np.ndarray, segments: list[Segment]) -> np.ndarray:
    """Which words of the document's side of a chain, and of what stands around it, match.

    Between two segments the alignment keeps to the first one's offset up to the best place for a
    change to the second one's; past the ends it keeps to the offset of the last segment there.
    """
    def same(begin: int, end: int, shift: int) -> np.ndarray:
        low, high = max(begin, -shift, 0), min(end, len(source) - shift, len(text))
        found = np.zeros(max(end - begin, 0), bool)
        if high > low:
            found[low - begin : high - begin] = text[low:high] == source[low + shift : high + shift]
        return found

    at, place, _ = segments[0]
    match = [same(0, at, place - at)]
    for (at, place, n), after in zip(segments, [*segments[1:], None], strict=True):
        match.append(same(at, at + n, place - at))
        end = at + n
        if after is None:
            match.append(same(end, len(text), place - at))
        elif after[0] > end:
            ours, theirs = same(end, after[0], place - at), same(end, after[0], after[1] - after[0])
            change = int((np.concatenate([[0], np.cumsum(ours)]) + np.concatenate([np.cumsum(theirs[::-1])[::-1], [0]])).argmax())
            match += [ours[:change], theirs[change:]]
    return np.concatenate(match)


def _word_lists(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """``id`` and ``words`` (32-bit hashes) of the documents that ``needed`` names, and few others."""
    table = docs.sparkSession.sparkContext.broadcast(key_filter(needed, F.xxhash64("id")))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.filter(pa.array(may_hold(table.value, batch.column("key").to_numpy())))):
                of = words(part.column("text"))
                hashes = pa.array((of.hashes >> np.uint64(32)).astype(np.uint32).view(np.int32))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(of.offsets.astype(np.int32), hashes)], ["id", "words"])

    doc = F.col("doc_id").cast("long")
    texts = docs.where("doc_id is not null").select(doc.alias("id"), F.col("text").cast("string"), F.xxhash64(doc).alias("key"))
    return map_batches(texts, listed, "id long, words array<int>")


def _aligned(chained: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source_id``, ``start`` and ``end`` (word numbers) of what is alike in chains."""
    lists = written(_word_lists(docs, chained.select(F.explode(F.array("doc_id", "source_id")).alias("id")).distinct()), "word-lists")

    def region(side: int) -> tuple:
        first = F.greatest(F.col("span")[side] - FLANK, F.lit(0))
        return first, F.slice("words", first + 1, F.col("span")[side + 1] + FLANK - first)

    own, other = region(0), region(2)
    both = (chained.join(lists.withColumnRenamed("id", "doc_id"), "doc_id")
            .select(*chained.columns, own[0].alias("text_from"), own[1].alias("text"))
            .join(lists.withColumnRenamed("id", "source_id"), "source_id")
            .select("doc_id", "source_id", "segments", "sizes", "text_from", "text", other[0].alias("source_from"), other[1].alias("source")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, origin, flat, sizes, text_from, text, source_from, source in zip(*batch.columns, strict=True):
                begin = np.array([text_from.as_py(), source_from.as_py(), 0])
                ours, theirs = text.values.to_numpy(), source.values.to_numpy()
                places = flat.values.to_numpy().reshape(-1, 3) - begin
                parts = []
                for chain in np.split(places, np.cumsum(sizes.values.to_numpy())[:-1]):
                    near = np.maximum(chain[0] - FLANK, 0) * [1, 1, 0]
                    to = chain[-1] + chain[-1][2] + FLANK
                    match = align(ours[near[0] : to[0]], theirs[near[1] : to[1]], [tuple(p) for p in (chain - near).tolist()])
                    parts += [(int(first + near[0] + begin[0]), int(last + near[0] + begin[0])) for first, last in alike(match, SEED)]
                found += [(doc.as_py(), origin.as_py(), *part) for part in joined(parts)]
            columns = zip(*found, strict=True) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 2, strict=True)],
                                             ["doc_id", "source_id", "start", "end"])

    return map_batches(both, compared, "doc_id long, source_id long, start int, end int")


def _found(matches: DataFrame, docs: DataFrame) -> DataFrame:
    """Passages that a document shares with one other, from matches of the two."""
    parts = written(_aligned(written(_chained(matches), "chains"), docs), "aligned-chains")
    return parts.where(F.col("end") - F.col("start") >= PASSAGE)


def _further(repeated: DataFrame, shared: DataFrame, passages: DataFrame) -> DataFrame:
    """Matches for seeds outside of ``passages``, with documents that are not the first to have them.

    Where a text is put together from common lines, each line's first holder may be another document.
    Two seeds that stand far apart in a passage lead to the first document that has both.
    """
    rows = shared.select("doc_id", "at", "seed", F.lit(0).alias("end")).unionByName(
        passages.select("doc_id", F.col("start").alias("at"), F.lit(None).cast("long").alias("seed"), "end"))
    before = Window.partitionBy("doc_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    outside = written(rows.withColumn("reached", F.max("end").over(before))
                      .where(F.col("seed").isNotNull() & (F.col("at") + SEED > F.col("reached"))).select("doc_id", "at", "seed"), "seeds-outside")
    holders = repeated.join(written(outside.select("seed").distinct(), "open-seeds"), "seed").join(
        outside.select("doc_id", "at", F.lit(True).alias("outside")).distinct(), ["doc_id", "at"], "left")

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, places, found, free = (np.empty(0, t) for t in (np.int64, np.int64, np.int64, bool))
        for batch in _and_end(batches):
            if batch:
                new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "at", "seed", "outside")]
                ids, places, found, free = (np.concatenate(c) for c in zip((ids, places, found, free), new, strict=True))
            # Seeds at the end of a batch may have partners in the next one.
            ready = len(ids) if batch is None else max(len(ids) - APART[1] - 1, 0)
            columns = [[], [], [], []]
            for step in range(1, APART[1] + 1):
                i = np.arange(min(ready, len(ids) - step)) if len(ids) > step else np.empty(0, np.int64)
                far = places[i + step] - places[i]
                i = i[(ids[i + step] == ids[i]) & (far >= APART[0]) & (far <= APART[1])]
                pair = mix(found[i].view(np.uint64) * np.uint64(3) + found[i + step].view(np.uint64))
                for column, values in zip(columns, (pair.view(np.int64), ids[i], places[i], free[i] & free[i + step]), strict=True):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["pair", "doc_id", "at", "outside"])
            ids, places, found, free = (c[ready:] for c in (ids, places, found, free))

    sorted_rows = (holders.select("doc_id", F.col("at").cast("long"), "seed", F.coalesce("outside", F.lit(False)).alias("outside"))
                   .repartition("doc_id").sortWithinPartitions("doc_id", "at"))
    pairs = written(map_batches(sorted_rows, paired, "pair long, doc_id long, at long, outside boolean"), "seed-pairs")
    first = (pairs.groupBy("pair").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last"))
             .where(F.col("first.doc_id") < F.col("last")).select("pair", F.col("first.doc_id").alias("source_id"), F.col("first.at").alias("source_at")))
    return (pairs.where("outside").join(written(first, "first-pairs"), "pair").where(F.col("doc_id") > F.col("source_id"))
            .select("doc_id", "source_id", F.col("at").cast("int"), F.col("source_at").cast("int")).distinct())


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more that an earlier document (by id) has as well, four words in
    five alike: ``doc_id``, ``start`` and ``end`` (word numbers, end exclusive) and ``source_ids``.

    Words are parted by white space and A-Z count as a-z. Each source has 50 words
    or more of the passage on its own; such passages that touch are one. The first document that has a passage gets no row for it. Ids are
    whole numbers; rows without an id or with a short, empty or null text have no passages.
    """
    # Most seeds occur once; only those that recur are shuffled and stored with their places.
    repeated = written(seeds(docs, recurring(seeds(docs), F.col("seed"))), "seeds")
    first = repeated.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last"))
    # Written, so that the join has a plain shuffle on either side and Spark can split a common seed's.
    origin = written(first.where(F.col("first.doc_id") < F.col("last"))
                     .select("seed", F.col("first.doc_id").alias("source_id"), F.col("first.at").alias("source_at")), "first-places")
    shared = repeated.join(origin, "seed").where(F.col("doc_id") > F.col("source_id"))
    direct = _found(shared.select("doc_id", "source_id", "at", "source_at"), docs)
    parts = direct.unionByName(_found(_further(repeated, shared, direct), docs))
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum(F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (parts.withColumn("reached", reached).withColumn("number", number).groupBy("doc_id", "number")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.array_sort(F.collect_set("source_id")).alias("source_ids"))
            .drop("number"))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages cut out of ``text``; documents left without a word go.

    ``n_chars``, where there is one, follows the new text. Other columns stay.
    """
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts_of_text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text"), batch.column("cuts_of_text").to_pylist(), strict=True):
                if spans:
                    of, data = words(pa.array([text.as_py()])), text.as_py().encode()
                    ends = [0, *(int(of.starts[s["end"]]) if s["end"] < len(of.starts) else len(data) for s in spans)]
                    begins = [*(int(of.starts[s["start"]]) for s in spans), len(data)]
                    texts.append(b"".join(data[a:b] for a, b in zip(ends, begins, strict=True)).decode())
                else:
                    texts.append(text.as_py())
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["cuts_of_text"])

    joined = docs.join(cuts, "doc_id", "left")
    marked = joined.where("cuts_of_text is not null")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    shorter = map_batches(marked.select(*docs.columns, "cuts_of_text"), cut, schema).where(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.where("cuts_of_text is null").select(*docs.columns).unionByName(shorter.select(*docs.columns))
