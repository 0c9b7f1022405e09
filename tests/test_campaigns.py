"""Campaigns, reuse and unseen indicators against the same rules in plain Python."""

import datetime as dt
import re

import scanners
from test_graph import current_rows
from threatlens.operators import campaigns
from threatlens.plans import archive, batches, clusters
from threatlens.sources.tables import read_table


def indicators(text):
    t = text or ""
    return set(scanners.origins(t)) | set(scanners.addresses(t)) | set(scanners.hashes(t))


def sightings(rows):
    seen = {}
    for r in rows:
        for value in indicators(r["text"]):
            seen.setdefault(value, []).append(r)
    return {v: (min(r["ts"] for r in of), max(r["ts"] for r in of), len(of), len({r["channel"] for r in of})) for v, of in seen.items()}


def test_trace_campaigns(spark, folder):
    rows = current_rows(spark, folder)
    common = {v for v, s in sightings(rows).items() if s[3] > 50}
    root, members = {}, {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    carriers = [(r, sorted(indicators(r["text"]) - common)) for r in rows]
    for _, values in carriers:
        for value in values:
            root[find(value)] = find(values[0])
    for r, values in carriers:
        if values:
            members.setdefault(find(values[0]), []).append((r, values))
    want = set()
    for group in members.values():
        if len(group) > 1:
            ordered = sorted((r["ts"], r["channel"], r["message_id"]) for r, _ in group)
            want.add((*ordered[0][1:], ordered[0][0], ordered[-1][0], len(group), len({c for _, c, _ in ordered}),
                      len({v for _, values in group for v in values})))
    found = [tuple(r) for r in archive.trace_campaigns(spark, folder).collect()]
    assert set(found) == want and len(found) == len(want) > 0


def test_members_follow_links_over_several_messages(spark):
    # Made-up messages: 1 and 3 have nothing in common but message 2; the last indicator is in too many channels.
    at = dt.datetime(2024, 1, 1)
    texts = [("a", 1, "192.0.2.1"), ("b", 2, "192.0.2.1 192.0.2.2"), ("c", 3, "192.0.2.2 192.0.2.9"), ("d", 4, "192.0.2.9"),
             ("e", 5, "192.0.2.9"), ("f", 6, None)]
    current = spark.createDataFrame([(c, i, at, t) for c, i, t in texts], "channel string, message_id long, ts timestamp, text string")
    found, members = campaigns.trace_campaigns(current, max_channels=2)
    assert [tuple(r) for r in found.collect()] == [("a", 1, at, at, 3, 3, 2)]
    assert sorted(tuple(r) for r in members.collect()) == [("a", 1, "a", 1), ("a", 1, "b", 2), ("a", 1, "c", 3)]
    assert campaigns.trace_campaigns(current.limit(0))[0].isEmpty()


def test_missed_by_keywords(spark, folder):
    words = [r.keyword.lower() for r in read_table(spark, folder, "watch_keywords").collect()]
    rows = current_rows(spark, folder)
    hit = {v for r in rows if any(w in (r["text"] or "").lower() for w in words) for v in indicators(r["text"])}
    want = {v: s for v, s in sightings(rows).items() if v not in hit}
    assert {r.value: tuple(r)[2:] for r in archive.indicators_missed_by_keywords(spark, folder).collect()} == want


def restored(text):
    t = re.sub(r"\[\.\]|\(\.\)|\[dot\]|\(dot\)|\[:\]|\[://\]", lambda m: "." if m[0][1:-1].lower() in (".", "dot") else m[0][1:-1], text, flags=re.I)
    return re.sub("(?:hxxp|http)(s?)://", lambda m: f"http{m[1].lower()}://", t, flags=re.I)


def test_recover_defanged(spark, folder):
    rows = current_rows(spark, folder)
    posted = sightings(rows)
    want = {v: s for v, s in sightings([r | {"text": restored(r["text"] or "")} for r in rows]).items() if v not in posted}
    assert {r.value: tuple(r)[2:] for r in archive.recover_defanged_indicators(spark, folder).collect()} == want
    # A made-up post in disarmed spelling.
    post = spark.createDataFrame([("a", 1, dt.datetime(2024, 1, 1), "HXXPS://files[.]example/x 192.0[dot]2.7")],
                                 "channel string, message_id long, ts timestamp, text string")
    assert {r.value for r in campaigns.recover_defanged(post).collect()} == {"https://files.example", "192.0.2.7"}


def test_reuse_across_runs(spark, folder):
    first, seen = {}, {}
    for r in read_table(spark, folder, "scheduled_batches").collect():
        for value in {v for text in (r.urls, r.ip_addresses, r.hashes) for v in (text or "").split(",") if v}:
            post = (value, r.channel_name, r.date, r.message)
            first[post] = min(first.get(post, r.run_started_at), r.run_started_at)
    for (value, *_), run in first.items():
        seen.setdefault(value, []).append(run)
    want = {v: (min(runs), max(runs), len(set(runs)), len(runs), (max(runs).date() - min(runs).date()).days)
            for v, runs in seen.items() if len(set(runs)) > 1}
    assert {r.value: tuple(r)[2:] for r in batches.ioc_reuse_across_runs(spark, folder).collect()} == want


def test_channel_sentiment_trend(spark, folder):
    weeks = {}
    for r in batches.analysed(spark, folder).where("channel is not null").collect():
        day = r.ts.date()
        weeks.setdefault((r.channel, day - dt.timedelta(days=day.weekday())), []).append(r.compound)
    found = batches.channel_sentiment_trend(spark, folder).collect()
    assert len(found) == len(weeks) > 0
    for r in found:
        scores = weeks[r.channel_name, r.week_start]
        known = [s for s in scores if s is not None]
        assert r.messages == len(scores)
        if known:
            assert abs(r.avg_compound - sum(known) / len(known)) < 1e-9
            assert r.high_share == sum(s <= -0.5 for s in known) / len(known)
        else:
            assert r.avg_compound is r.high_share is None


def test_cluster_topics(spark, folder):
    labels = {(r.batch_file, r.row_no): r.cluster for r in clusters.cluster_messages(spark, folder).collect()}
    everywhere, inside = {}, {}
    ignored = clusters.C.english_stop_words()
    assert {"the", "dont", "not"} <= set(ignored)
    for r in clusters.tfidf_vectors(spark, folder).collect():
        if r.term not in ignored and not any(c.isdecimal() for c in r.term):
            everywhere[r.term] = everywhere.get(r.term, 0) + 1
            cluster = labels[r.batch_file, r.row_no]
            if cluster >= 0:
                terms = inside.setdefault(cluster, {})
                terms[r.term] = terms.get(r.term, 0) + 1
    want = {(c, i, t, terms[t]) for c, terms in inside.items()
            for i, t in enumerate(sorted(terms, key=lambda t: (-terms[t], everywhere[t], t))[:5], 1)}
    assert {tuple(r) for r in clusters.cluster_topics(spark, folder).collect()} == want and want
