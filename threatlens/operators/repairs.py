"""Repair of stored indicator lists that differ from what a message holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions import dates, iocs
from threatlens.session import checkpoint_root
from threatlens.sources import parts

STORED = {"urls": "urls", "ips": "ip_addresses", "hashes": "hashes"}
"""Each list of indicators and the column that stores it, comma-joined."""


def with_fresh_lists(rows: DataFrame) -> DataFrame:
    """Add ``fresh``, the lists extracted from each message as the collector does."""
    return rows.withColumn("fresh", F.struct(iocs.url_origins("message").alias("urls"), iocs.valid_ips("message").alias("ips"),
                                             iocs.hashes("message", "collect").alias("hashes")))


def stored_form(name: str) -> Column:
    """A fresh list as it is stored: comma-joined, null if empty."""
    return F.nullif(F.array_join(f"fresh.{name}", ","), F.lit(""))


def list_differences(rows: DataFrame) -> DataFrame:
    """Rows whose stored lists lack values of the message or have others; order and repeats don't count.

    ``urls``, ``ips`` and ``hashes`` are the fresh lists; ``missing`` and ``surplus`` are the distinct values, over
    all three, that the stored lists lack or have too many, sorted. Repeated rows stay.
    """
    found = with_fresh_lists(rows)
    stored = {name: iocs.split_list(column) for name, column in STORED.items()}

    def over_all(pairs: list[Column]) -> Column:
        return F.array_sort(F.array_distinct(F.concat(*pairs)))

    return found.select(
        "batch_file", "row_no", *[F.col(f"fresh.{name}").alias(name) for name in STORED],
        over_all([F.array_except(f"fresh.{name}", old) for name, old in stored.items()]).alias("missing"),
        over_all([F.array_except(old, f"fresh.{name}") for name, old in stored.items()]).alias("surplus"),
    ).where((F.size("missing") > 0) | (F.size("surplus") > 0))


def by_day(rows: DataFrame) -> DataFrame:
    """Add ``part``: the day of each row's date, or ``undated``."""
    return rows.withColumn("part", F.coalesce(F.to_date(dates.parse_collector_date("date")).cast("string"), F.lit("undated")))


def write_corrected(rows: DataFrame, dataset: str) -> str:
    """Store ``rows`` (with their ``part``) in ``dataset`` with the fresh lists; returns the new snapshot."""
    fresh = with_fresh_lists(rows).withColumns({column: stored_form(name) for name, column in STORED.items()})
    return parts.write_parts(fresh.drop("fresh"), dataset)


def repair_dataset(rows: DataFrame, dataset: str) -> DataFrame:
    """Rewrite those days of a stored dataset whose ``rows`` are not as extracted now, to the letter.

    ``rows`` are the dataset's current rows. Returns the days rewritten; a second run finds none.
    """
    same = [F.col(column).eqNullSafe(stored_form(name)) for name, column in STORED.items()]
    wrong = with_fresh_lists(rows).where(~(same[0] & same[1] & same[2])).select("part").distinct()
    # Days are few; they are stored first so that the rewrite reads their files only.
    checkpoint_root(rows.sparkSession)
    days = wrong.checkpoint()
    if not days.isEmpty():
        write_corrected(rows.join(days, "part", "left_semi"), dataset)
    return days
