"""Indicator-of-compromise extraction as column expressions.

Every extractor returns an array that keeps duplicates and text order, and ``[]`` for null
text, so that sizes can be summed directly. Two profiles exist because the collector and the
analyser extract differently: the collector keeps URL origins, validated IPv4 and full-form IPv6,
and hashes grouped by type; the analyser keeps full URLs, unvalidated IPv4 and hashes in text order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.functions import patterns as P


def empty_strings() -> Column:
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _find_all(text, pattern: str, group: int = 0) -> Column:
    t = _col(text)
    return F.coalesce(F.regexp_extract_all(t, F.lit(pattern), group), empty_strings())


def url_origins(text) -> Column:
    """Scheme and host of each URL (collector form)."""
    return _find_all(text, P.URL_ORIGIN)


def full_urls(text) -> Column:
    """URLs with path and query (analyser form)."""
    return _find_all(text, P.URL_FULL)


def ipv4_candidates(text) -> Column:
    """Dotted quads without range validation (analyser form)."""
    return _find_all(text, P.IPV4)


def valid_ips(text) -> Column:
    """Valid IPv4 addresses in text order, then full-form IPv6 matches (collector form)."""
    v4 = F.filter(_find_all(text, P.IPV4), lambda ip: ip.rlike(P.IPV4_VALID))
    return F.concat(v4, _find_all(text, P.IPV6))


def hashes(text, profile: str = "collect") -> Column:
    """MD5/SHA-1/SHA-256 shaped hex runs.

    ``collect`` lists all 32-digit runs, then 40, then 64, each group in text order;
    ``analyze`` lists them in text order.
    """
    if profile == "analyze":
        return _find_all(text, P.HASH_ANY)
    if profile != "collect":
        raise ValueError(f"unknown profile {profile!r}")
    return F.concat(_find_all(text, P.HASH_MD5), _find_all(text, P.HASH_SHA1),
                    _find_all(text, P.HASH_SHA256))


def hash_type(value) -> Column:
    """md5, sha1 or sha256 by length (32, 40, anything else)."""
    n = F.length(_col(value))
    return F.when(n == 32, "md5").when(n == 40, "sha1").otherwise("sha256")


def ip_type(value) -> Column:
    return F.when(F.instr(_col(value), ":") > 0, "ipv6").otherwise("ipv4")


def typed_iocs_collect(text) -> Column:
    """array<struct<ioc_type, value>> of a message's collector-profile indicators.

    URL origins typed ``url``, valid IPs typed ``ipv4``/``ipv6``, and hashes typed by length
    (32 md5, 40 sha1, 64 sha256). Repeats within the message are kept.
    """
    def typed(arr: Column, typer) -> Column:
        return F.transform(arr, lambda v: F.struct(typer(v).alias("ioc_type"), v.alias("value")))

    return F.concat(
        typed(url_origins(text), lambda v: F.lit("url")),
        typed(valid_ips(text), ip_type),
        typed(hashes(text, "collect"), hash_type),
    )


def split_list(text) -> Column:
    """Split a comma-joined list, dropping empty pieces; null or empty text gives []."""
    t = _col(text)
    return F.coalesce(F.array_remove(F.split(t, ","), ""), empty_strings())


def count_list_pieces(text) -> Column:
    """Pieces of a comma-joined list as the collector counts them: commas plus one, 0 if empty."""
    t = _col(text)
    return F.when(t.isNull() | (F.length(t) == 0), F.lit(0)).otherwise(
        F.length(t) - F.length(F.regexp_replace(t, ",", "")) + 1)
