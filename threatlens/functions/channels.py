"""Channel references: mentions in text, configured links, and the handle join key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.functions import patterns as P


def empty_strings() -> Column:
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mentions(text) -> Column:
    """Distinct '@handle's mentioned through t.me/, @ and telegram.me/ forms, sorted.

    Each form is searched separately, case-sensitively and without a left boundary, so an
    e-mail domain counts and an invite link yields ``@joinchat``.
    """
    t = _col(text)
    found = F.concat(
        F.coalesce(F.regexp_extract_all(t, F.lit(P.MENTION_TME), 1), empty_strings()),
        F.coalesce(F.regexp_extract_all(t, F.lit(P.MENTION_AT), 1), empty_strings()),
        F.coalesce(F.regexp_extract_all(t, F.lit(P.MENTION_TELEGRAM_ME), 1), empty_strings()),
    )
    return F.array_sort(F.array_distinct(F.transform(found, lambda h: F.concat(F.lit("@"), h))))


def normalize_handle(link) -> Column:
    """Canonical '@handle' for a configured channel link, or null when it is not a valid handle.

    Strips the ends, reduces ``https://t.me/...`` and ``https://telegram.me/...`` URLs to their
    last path segment, prefixes '@', and requires the name to be a 5-32 character handle.
    """
    s = F.regexp_replace(_col(link), P.STRIP, "")
    url = s.startswith("https://t.me/") | s.startswith("https://telegram.me/")
    name = F.regexp_replace(F.when(url, F.substring_index(s, "/", -1)).otherwise(s), "^@", "")
    return F.when(name.rlike(P.HANDLE_ANCHORED), F.concat(F.lit("@"), name))


def handle_key(handle) -> Column:
    """Join key between handles and archive channels: without '@', lower-cased."""
    return F.lower(F.regexp_replace(_col(handle), "^@", ""))


def clean_link(link) -> Column:
    """Bare channel name or canonical invite URL for a raw link, else null.

    The link is cut at its first ')' and stripped. Five or more ASCII word characters are kept
    as they are; otherwise the run after the first ``t.me/`` (skipping ``joinchat/``) is taken,
    becoming ``https://t.me/joinchat/<run>`` when the link mentions ``joinchat``.
    """
    s = F.regexp_replace(F.substring_index(_col(link), ")", 1), P.STRIP, "")
    run = F.regexp_extract(s, P.TME_LINK, 1)
    found = s.rlike(P.TME_LINK)
    return (F.when(s.rlike(P.BARE_NAME), s)
            .when(found & (F.instr(s, "joinchat") > 0), F.concat(F.lit("https://t.me/joinchat/"), run))
            .when(found, run))
