"""Column expressions over message text: emptiness, keyword hits, cleaning, UTF-8 repair."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.functions import patterns as P


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_non_empty(text) -> Column:
    """True when text is neither null nor the empty string (whitespace-only text counts)."""
    t = _col(text)
    return t.isNotNull() & (F.length(t) > 0)


def keyword_array(keywords: Iterable[str]) -> Column:
    """A literal array of the distinct lower-cased keywords, in sorted order."""
    distinct = sorted({k.lower() for k in keywords if k is not None})
    return F.array(*[F.lit(k) for k in distinct]).cast("array<string>")


def matched_keywords(text, keywords: Column) -> Column:
    """Distinct lower-cased keywords that occur in the lower-cased text, sorted; [] for null text.

    ``keywords`` is an array column (a literal from ``keyword_array``); the test is a plain
    substring search, so ``hack`` matches ``shack`` and ``zero-day`` does not match ``zeroday``.
    """
    low = F.lower(_col(text))
    hits = F.filter(keywords, lambda k: F.instr(low, k) > 0)
    return F.when(low.isNull(), F.array().cast("array<string>")).otherwise(
        F.array_sort(F.array_distinct(hits)))


def literal_alternation(words: Iterable[str]) -> str:
    """A Java regex matching any of ``words`` literally."""
    return "|".join("\\Q" + w.replace("\\E", "\\E\\\\E\\Q") + "\\E" for w in words)


def has_keyword(text, keywords: Iterable[str]) -> Column:
    """True when the lower-cased text contains any lower-cased keyword as a plain substring;
    false for null text or an empty list. One regex scan of the lower-cased text."""
    kws = sorted({k.lower() for k in keywords if k is not None})
    if not kws:
        return F.lit(False)
    return F.coalesce(F.lower(_col(text)).rlike(literal_alternation(kws)), F.lit(False))


def clean_text(text) -> Column:
    """Normalise text for clustering.

    Deletes runs starting with ``http`` or ``www`` up to the next whitespace, then every
    character that is neither a word character nor whitespace, lower-cases, and strips
    whitespace from both ends. Null text gives ''.
    """
    t = F.coalesce(_col(text), F.lit(""))
    t = F.regexp_replace(t, P.URLISH, "")
    t = F.regexp_replace(t, P.NONWORD, "")
    t = F.lower(t)
    return F.regexp_replace(t, P.STRIP, "")


def drop_invalid_utf8(text) -> Column:
    """Remove characters that cannot be encoded as UTF-8; valid text passes unchanged.

    Spark substitutes U+FFFD for invalid bytes when repairing; only rows that were invalid to
    begin with have those substitutes removed, so a genuine U+FFFD in valid text stays.
    """
    t = _col(text)
    repaired = F.regexp_replace(F.make_valid_utf8(t), "�", "")
    return F.when(t.isNull(), F.lit(None).cast("string")).when(
        F.is_valid_utf8(t), t).otherwise(repaired)
