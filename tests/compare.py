"""Comparison of Spark results with DuckDB reference SQL or with brute-force expectations."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["chat_archive", "scraped_batches", "initial_links", "watch_keywords", "sentiment_terms",
          "channel_cursor"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 9))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2 ** 53 else (4, v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (5, v.isoformat())
    if isinstance(v, dt.date):
        return (6, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (7, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (8, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (9, str(v))


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(v.asDict(recursive=True) if hasattr(v, "asDict") else v) for v in r))
    return sorted(out)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(spark_df, con, sql: str) -> None:
    a, b = spark_rows(spark_df), duck_rows(con, sql)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark {x}\n sql   {y}"
