"""What the steps share: intermediate tables, key filters, and functions on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from threatlens.keys import FILTER_BITS, key_filter, may_hold, recurring
from threatlens.session import ship_package, written

__all__ = ["FILTER_BITS", "key_filter", "map_batches", "may_hold", "read_file", "recurring", "written"]


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package at hand on every executor."""
    ship_package(df.sparkSession)

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()  # the worker process waits for other tasks

    return df.mapInArrow(tidy, schema)


def read_file(path: str) -> bytes:
    """A small file that the driver sees; its content is then sent to the executors."""
    with open(path, "rb") as file:
        return file.read()
