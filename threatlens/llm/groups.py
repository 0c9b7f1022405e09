"""Connected groups of a graph whose edges may be far more than its vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.storage import written


def connected(edges: DataFrame) -> DataFrame:
    """``vid`` and ``label``, the least vertex of its group, for every vertex that an edge names.

    ``edges`` has ``vid_a`` and ``vid_b``. Every vertex points to its least neighbour, if that is
    smaller than itself; what points to the same vertex in the end becomes one, and only edges
    between the merged vertices go on to the next round, so their number falls fast.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return (pairs.where("vid_a <> vid_b")
                .select(F.least("vid_a", "vid_b").alias("low"), F.greatest("vid_a", "vid_b").alias("high")).distinct())

    labels = edges.select(F.explode(F.array("vid_a", "vid_b")).alias("vid")).distinct().withColumn("label", F.col("vid"))
    left = written(ordered(edges), "edges")
    while not left.isEmpty():
        roots = written(left.groupBy("high").agg(F.min("low").alias("root")), "roots")
        while True:
            above = roots.select(F.col("high").alias("root"), F.col("root").alias("above"))
            next_roots = written(roots.join(above, "root", "left").select("high", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")), "roots")
            moved = not next_roots.where("moved").isEmpty()
            roots = next_roots.drop("moved")
            if not moved:
                break
        named = left
        for end in ("low", "high"):
            of = roots.select(F.col("high").alias(end), F.col("root").alias(f"{end}_root"))
            named = named.join(of, end, "left").withColumn(f"vid_{end}", F.coalesce(f"{end}_root", end))
        left = written(ordered(named.select(F.col("vid_low").alias("vid_a"), F.col("vid_high").alias("vid_b"))), "edges")
        labels = labels.join(roots.withColumnRenamed("high", "label"), "label", "left").select("vid", F.coalesce("root", "label").alias("label"))
    return written(labels, "labels")
