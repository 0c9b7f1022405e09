"""Near-duplicate embeddings by NN-descent.

A first neighbour graph comes from vectors that fall on the same side of random planes. Each round
then compares the neighbours of every vector with one another and keeps the nearest. Vectors joined
by edges above the threshold form groups; inside a group neighbour lists are enlarged to all members.
Where lists are full of a vector's own group, links to other groups are searched for until none is
left. Equal vectors are searched for once. A sample compared with all vectors audits the recall.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.groups import connected
from threatlens.llm.storage import map_batches, written

NEIGHBOURS = 10
TABLES = 12
"""Fewest tables of random planes; there are more for many vectors."""
MET = 0.98
"""Chance that two vectors at the threshold share a leaf of some table."""
LEAF = 256
"""Usual number of vectors on the same side of all planes of a table."""
LARGEST = 1_024
"""Larger leaves and groups are dealt into blocks of about this size."""
ROUNDS = (2, 5, 20)
"""Fewest rounds of descent, rounds after which each brings new tables, and most rounds; the recall
decides between them."""
AUDITED = 200
"""This many vectors, those whose id has the smallest hash, are compared with all others."""
RECALL = 0.97


def _unit(raw: list[bytes]) -> np.ndarray:
    """Vectors of length 1 in double precision."""
    found = np.frombuffer(b"".join(raw), np.float64).reshape(len(raw), -1)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``raw`` (doubles) of the vectors that have a direction.

    Vectors that are null, zero or hold null or non-finite components are left out, and so are
    those of another length than most.
    """
    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("vec_id").to_pylist(), []
            for value in batch.column("embedding"):
                values = value.values
                row = None if values is None or values.null_count or not len(values) else values.to_numpy().astype(np.float64)
                with np.errstate(over="ignore"):
                    found.append(row.tobytes() if row is not None and 0 < np.sum(row * row) < np.inf else None)
            keep = [i for i, f in enumerate(found) if f is not None and ids[i] is not None]
            yield pa.RecordBatch.from_pydict({"vec_id": pa.array([ids[i] for i in keep], pa.int64()), "raw": pa.array([found[i] for i in keep], pa.binary())})

    rows = written(map_batches(embeddings.select(F.col("vec_id").cast("long"), "embedding"), raw, "vec_id long, raw binary")
                   .dropDuplicates(["vec_id"]), "vectors")
    usual = rows.groupBy(F.length("raw").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.length("raw") == (usual["size"] if usual else 0))


def _blocks(rows: DataFrame, keys: list[str], function, schema: str) -> DataFrame:
    """Apply ``function`` to the columns of each group of rows that agree in ``keys``."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        names = schema_names
        for batch in _and_end(batches):
            found = []
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True) if batch else [(None,) * 9]
            for row in rows:
                if row[: len(keys)] != now:
                    if held:
                        found.append(function(*(list(c) for c in zip(*held, strict=True))))
                    now, held = row[: len(keys)], []
                if batch:
                    held.append(row[len(keys) :])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names)

    schema_names = [part.split()[0] for part in schema.split(", ")]
    others = [c for c in rows.columns if c not in keys]
    return map_batches(rows.select(*keys, *others).repartition(*keys).sortWithinPartitions(*keys), each, schema)


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _nearest(edges: DataFrame, number: int = NEIGHBOURS) -> DataFrame:
    order = Window.partitionBy("vec_id").orderBy(F.desc("cosine"), "other")
    return (edges.groupBy("vec_id", "other").agg(F.max("cosine").alias("cosine"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= number).drop("place"))


def tables_for(bits: int, similar: float) -> int:
    """How many tables of so many planes it takes to bring similar vectors together."""
    together = (1 - np.arccos(similar) / np.pi) ** bits
    return TABLES if together > 1 - (1 - MET) ** (1 / TABLES) else int(np.ceil(np.log(1 - MET) / np.log1p(-together)))


def _leaves(vectors: DataFrame, total: int, similar: float, seed: int = 11) -> DataFrame:
    """``leaf``, ``block``, ``vec_id``, ``raw`` and ``label`` of each vector in every table."""
    bits = max(int(np.log2(max(total, 1) / LEAF)), 0)
    tables = tables_for(bits, similar)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(batch.column("raw").to_pylist())
                planes = np.random.default_rng(seed).standard_normal((unit.shape[1], tables * max(bits, 1)))
                side = (unit @ planes > 0).reshape(len(unit), tables, -1)[:, :, :bits]
                leaf = (side * (1 << np.arange(bits))).sum(axis=2) * tables + np.arange(tables)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(leaf.astype(np.int64)), pa.list_(pa.int64()))], ["vec_id", "raw", "label", "leaves"])

    rows = (map_batches(vectors.select("vec_id", "raw", "label"), dealt, "vec_id long, raw binary, label long, leaves array<long>")
            .select(F.explode("leaves").alias("leaf"), "vec_id", "raw", "label"))
    sizes = rows.groupBy("leaf").count().withColumn("blocks", F.ceil(F.col("count") / LARGEST)).drop("count")
    block = F.pmod(F.xxhash64("vec_id", "leaf"), F.col("blocks"))
    return rows.join(sizes, "leaf").select("leaf", block.alias("block"), "vec_id", "raw", "label")


def _first_graph(vectors: DataFrame, total: int, similar: float, seed: int = 11) -> DataFrame:
    def compared(ids: list[int], raw: list[bytes]) -> tuple[np.ndarray, ...]:
        unit, named = _unit(raw), np.array(ids)
        cosine = unit @ unit.T
        np.fill_diagonal(cosine, -2)
        near = np.argpartition(-cosine, min(NEIGHBOURS, len(ids) - 1), axis=1)[:, :NEIGHBOURS]
        row = np.repeat(np.arange(len(ids)), near.shape[1])
        found = cosine[row, near.reshape(-1)]
        keep = found > -2
        return named[row][keep], named[near.reshape(-1)][keep], found[keep]

    split = _leaves(vectors.withColumn("label", F.col("vec_id")), total, similar, seed).drop("label")
    return _nearest(_blocks(split, ["leaf", "block"], compared, "vec_id long, other long, cosine double"))


def _descend(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compare the neighbours of each vector, in either direction, with one another."""
    both = _nearest(graph.unionByName(graph.select(F.col("other").alias("vec_id"), F.col("vec_id").alias("other"), "cosine")), 2 * NEIGHBOURS)
    floor = graph.groupBy("vec_id").agg(F.min("cosine").alias("floor"))
    member = vectors.join(floor, "vec_id").select(F.col("vec_id").alias("other"), "raw", "floor")
    lists = both.select(F.col("vec_id").alias("centre"), "other").join(member, "other").select("centre", "other", "raw", "floor")

    def compared(ids: list[int], raw: list[bytes], floors: list[float]) -> tuple[np.ndarray, ...]:
        unit, named, least = _unit(raw), np.array(ids), np.array(floors)
        cosine = unit @ unit.T
        np.fill_diagonal(cosine, -2)
        row, column = np.nonzero(cosine > least[:, None])
        return named[row], named[column], cosine[row, column]

    return _nearest(graph.unionByName(_blocks(lists, ["centre"], compared, "vec_id long, other long, cosine double")))


def _bridges(vectors: DataFrame, named: DataFrame, total: int, similar: float) -> DataFrame:
    """``vid_a`` and ``vid_b``: for each vector in a leaf, its nearest of another group, if similar."""
    labelled = vectors.join(named, "vec_id", "left").withColumn("label", F.coalesce("component_id", "vec_id"))

    def compared(ids: list[int], raw: list[bytes], labels: list[int]) -> tuple[np.ndarray, ...]:
        unit, ids, labels = _unit(raw), np.array(ids), np.array(labels)
        cosine = np.where(labels[:, None] == labels, -2, unit @ unit.T)
        near = cosine.argmax(axis=1)
        found = cosine[np.arange(len(ids)), near] >= similar
        return ids[found], ids[near[found]]

    return _blocks(_leaves(labelled, total, similar), ["leaf", "block"], compared, "vid_a long, vid_b long").distinct()


def _groups(distinct: DataFrame, copies: DataFrame, graph: DataFrame, total: int, similar: float) -> DataFrame:
    """``vec_id`` and ``component_id`` of the vectors that have a link."""
    near = graph.where(F.col("cosine") >= similar).select(F.col("vec_id").alias("vid_a"), F.col("other").alias("vid_b"))
    edges = written(near.unionByName(copies), "links")
    while True:
        named = connected(edges).select(F.col("vid").alias("vec_id"), F.col("label").alias("component_id"))
        more = written(_bridges(distinct, named, total, similar), "bridges")
        if more.isEmpty():
            return named
        edges = edges.unionByName(more)


def _group_links(vectors: DataFrame, named: DataFrame, similar: float) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of the vectors that have a link."""
    sizes = named.groupBy("component_id").count().select("component_id", F.ceil(F.col("count") / LARGEST).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = vectors.join(named.join(sizes, "component_id").withColumn("own", own), "vec_id")
    # Block (i, j) counts the links from members of block i to those of block j.
    ours = rows.select("component_id", F.col("own").alias("i"), every.alias("j"), F.lit(True).alias("counts"), "vec_id", "raw")
    theirs = rows.select("component_id", every.alias("i"), F.col("own").alias("j"), F.lit(False).alias("counts"), "vec_id", "raw")

    def counted(counts: list[bool], ids: list[int], raw: list[bytes]) -> tuple[np.ndarray, ...]:
        unit, named, ask = _unit(raw), np.array(ids), np.array(counts)
        links = unit[ask] @ unit[~ask].T >= similar
        links &= named[ask][:, None] != named[~ask]
        return named[ask], links.sum(axis=1)

    keys = ["component_id", "i", "j"]
    found = _blocks(ours.unionByName(theirs), keys, counted, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    return found.join(named, "vec_id")


def recall(vectors: DataFrame, links: DataFrame, similar: float) -> float:
    """Share of the links of a bounded sample of vectors that were found; 1 if they have none."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED).collect()
    if not sample:
        return 1.0
    ids = np.array([row["vec_id"] for row in sample])
    unit = _unit([bytes(row["raw"]) for row in sample])

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _unit(batch.column("raw").to_pylist()) @ unit.T >= similar
                near &= batch.column("vec_id").to_numpy()[:, None] != ids
                yield pa.RecordBatch.from_pydict({"n": [int(near.sum())]})

    there = map_batches(vectors, exact, "n long").agg(F.sum("n")).first()[0] or 0
    found = links.where(F.col("vec_id").isin(ids.tolist())).agg(F.sum("n_links")).first()[0] or 0
    return found / there if there else 1.0


def near_vectors(embeddings: DataFrame, similar: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with a cosine of ``similar`` or more), ``component_id``
    (least id that links lead to) and ``kept``, one row per vector.

    Vectors without a direction link with nothing. Ids are whole numbers; rows without one are left
    out, and rows that repeat an id count as one vector.
    """
    vectors = usable_vectors(embeddings)
    first = written(vectors.groupBy("raw").agg(F.min("vec_id").alias("first")), "distinct-vectors")
    alike = written(vectors.join(first, "raw").select("vec_id", "raw", "first"), "equal-vectors")
    distinct = alike.where(F.col("vec_id") == F.col("first")).drop("first")
    copies = alike.where(F.col("vec_id") > F.col("first")).select(F.col("first").alias("vid_a"), F.col("vec_id").alias("vid_b"))
    total = distinct.count()
    graph = written(_first_graph(distinct, total, similar), "neighbours")
    for done in range(1, ROUNDS[2] + 1):
        if done > ROUNDS[1]:  # pairs without common neighbours are found by other planes only
            graph = _nearest(graph.unionByName(_first_graph(distinct, total, similar, seed=11 + done)))
        graph = written(_descend(graph, distinct), "neighbours")
        if done >= ROUNDS[0]:
            links = written(_group_links(vectors, _groups(distinct, copies, graph, total, similar), similar), "linked-vectors")
            share = recall(vectors, links, similar)
            if share >= RECALL:
                break
    else:
        warnings.warn(f"only {share:.1%} of the links of a sample were found after {done} rounds", stacklevel=2)
    ids: Column = F.col("vec_id").cast("long").alias("vec_id")
    component = F.coalesce("component_id", "vec_id")
    return (embeddings.where("vec_id is not null").select(ids).distinct().join(links, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))
