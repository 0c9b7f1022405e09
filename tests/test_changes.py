"""Edits and reposts against the same rules in plain Python."""

import statistics

import scanners
from test_graph import current_rows
from threatlens.plans import archive
from threatlens.sources.tables import read_table


def level(compound):
    return None if compound is None else "High" if compound <= -0.5 else "Medium" if compound < -0.2 else "Low"


def indicators(text):
    t = text or ""
    return set(scanners.origins(t)) | set(scanners.addresses(t)) | set(scanners.hashes(t))


def test_edit_drift(spark, folder):
    fetches = {}
    for r in read_table(spark, folder, "message_snapshots").collect():
        fetches.setdefault((r.channel, r.message_id), {})[r.fetched_at] = r
    want = {}
    for key, rows in fetches.items():
        ordered = [rows[at] for at in sorted(rows)]
        for old, new in zip(ordered, ordered[1:]):
            a, b, before, after = indicators(old.text), indicators(new.text), level(old.compound), level(new.compound)
            if old.text != new.text and (a != b or (before and after and before != after)):
                want[(*key, new.fetched_at)] = (old.fetched_at, sorted(b - a), sorted(a - b), before, after)
    found = archive.edit_drift(spark, folder).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == want and len(found) == len(want) > 0


def test_channel_repost_flow(spark, folder):
    posts, flow = {}, {}
    for r in current_rows(spark, folder):
        if r["text"] and r["text"].strip():
            first = posts.setdefault(r["text"], {})
            first[r["channel"]] = min(first.get(r["channel"], r["ts"]), r["ts"])
    for first in posts.values():
        source = min(first, key=lambda channel: (first[channel], channel))
        for channel in first.keys() - {source}:
            flow.setdefault((source, channel), []).append((first[channel], (first[channel] - first[source]).total_seconds()))
    found = {(r.source_channel, r.channel): r for r in archive.channel_repost_flow(spark, folder).collect()}
    assert found.keys() == flow.keys() and flow
    for pair, reposts in flow.items():
        times, delays = zip(*reposts)
        r = found[pair]
        assert (r.texts, r.first_repost, r.last_repost) == (len(reposts), min(times), max(times))
        assert abs(r.median_delay - statistics.median(delays)) < 1e-6
