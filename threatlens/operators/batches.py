"""Set operations over collector batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_message_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of batch frames aligned by column name; a column missing from a frame is null."""
    if not frames:
        raise ValueError("no frames to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
