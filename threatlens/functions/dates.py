"""Date parsing and formatting shared by the jobs (all instants are UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.functions import patterns as P

COLLECTOR_FORMAT = "yyyy-MM-dd HH:mm:ss"
STIX_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_collector_date(text) -> Column:
    """Instant of an exact ``yyyy-MM-dd HH:mm:ss`` text, or null for any other text.

    The layout is checked first, so lenient parses of other shapes are rejected, and impossible
    calendar dates such as 2024-02-30 give null.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit(COLLECTOR_FORMAT))
    return F.when(t.rlike(P.DATE_LAYOUT), parsed)


def collector_date(ts) -> Column:
    """A timestamp cut to the second, written ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(F.date_trunc("second", _col(ts)), COLLECTOR_FORMAT)


def stix_time(ts) -> Column:
    """A timestamp cut to the second, written ``yyyy-MM-ddTHH:mm:ssZ``."""
    return F.date_format(F.date_trunc("second", _col(ts)), STIX_FORMAT)


def parse_double(text) -> Column:
    """A decimal text as a double, or null when it does not parse."""
    return _col(text).try_cast("double")
