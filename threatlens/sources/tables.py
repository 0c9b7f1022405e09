"""Reading the stored tables and the small configuration lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Configuration tables are collected to the driver only below this many rows.
CONFIG_ROWS_LIMIT = 100_000
# More keywords than this are joined with the texts instead of being written into a pattern.
INLINE_KEYWORDS = 1_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored Parquet table, ``<folder>/<name>.parquet``.

    Instants are read and written in UTC, so the session time zone is pinned to UTC.
    """
    from threatlens.session import apply_job_conf

    apply_job_conf(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def collect_small(df: DataFrame, limit: int = CONFIG_ROWS_LIMIT) -> list:
    """Rows of a configuration table, refusing tables larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"configuration table exceeds {limit} rows")
    return rows


def watch_list(keywords: DataFrame, column: str = "keyword") -> list[str] | DataFrame:
    """Watch keywords as a list, or as a table of one column ``keyword`` where they are too many to be
    part of an expression. Both serve wherever messages are filtered by keywords."""
    rows = keywords.select(F.col(column).alias("keyword")).where("keyword is not null")
    few = rows.limit(INLINE_KEYWORDS + 1).collect()
    return [row[0] for row in few] if len(few) <= INLINE_KEYWORDS else rows


def keyword_list(keywords: DataFrame, column: str = "keyword") -> list[str]:
    """Watch keywords of a stream, which can't join them in steps (a bounded configuration list)."""
    return [r[0] for r in collect_small(keywords.select(column)) if r[0] is not None]


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is at most ``max_rows``; else leave it to
    the planner, which shuffles both sides."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
