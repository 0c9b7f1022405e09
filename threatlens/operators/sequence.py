"""Consecutive numbering of rows in a total order, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threatlens.session import checkpoint_root

_ROW_BITS = (1 << 33) - 1


def with_sequence(df: DataFrame, order_cols: Sequence[str], name: str = "seq") -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... following the total order ``order_cols``.

    The data is range-partitioned and sorted, each row gets its partition id and position, and
    the sorted frame is checkpointed so positions cannot change on recomputation. Only the
    per-partition row counts (one row per partition) go through a global window to become
    offsets.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    counts = ordered.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ordered.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_ROW_BITS))).cast("long"))
            .drop("_pid", "_mid", "_off"))
