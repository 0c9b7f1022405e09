"""Indicator rollups and analyser reports against Python computations over collected rows."""

import math
from collections import defaultdict

from threatlens.plans import archive as PA
from threatlens.plans import batches as PB
from threatlens.sources.tables import read_table

import scanners


def typed_iocs(t):
    if t is None:
        return []
    out = [("url", u) for u in scanners.origins(t)]
    out += [("ipv6" if ":" in ip else "ipv4", ip) for ip in scanners.addresses(t)]
    out += [({32: "md5", 40: "sha1"}.get(len(h), "sha256"), h) for h in scanners.hashes(t)]
    return out


def test_sightings_shared_and_estimates(spark, folder):
    rows = [r.asDict() for r in PA.current(spark, folder).collect()]
    seen = defaultdict(lambda: {"ts": [], "msgs": set(), "chans": defaultdict(list), "occ": 0})
    msgs = defaultdict(int)
    for r in rows:
        msgs[r["channel"]] += 1
        for k in typed_iocs(r["text"]):
            s = seen[k]
            s["ts"].append(r["ts"])
            s["msgs"].add((r["channel"], r["message_id"]))
            s["chans"][r["channel"]].append(r["ts"])
            s["occ"] += 1
    got = {(r["ioc_type"], r["value"]): (r["first_seen"], r["last_seen"], r["messages"], r["channels"],
                                          r["occurrences"])
           for r in PA.ioc_sightings(spark, folder).collect()}
    exp = {k: (min(s["ts"]), max(s["ts"]), len(s["msgs"]), len(s["chans"]), s["occ"]) for k, s in seen.items()}
    assert got == exp

    pairs = defaultdict(lambda: [0, None])
    for k, s in seen.items():
        if len(s["chans"]) > 50:
            continue
        cs = sorted(s["chans"])
        for i, a in enumerate(cs):
            for b in cs[i + 1:]:
                p = pairs[(a, b)]
                p[0] += 1
                t = min(min(s["chans"][a]), min(s["chans"][b]))
                p[1] = t if p[1] is None else min(p[1], t)
    got = {(r["channel_a"], r["channel_b"]): [r["shared"], r["first_shared"]]
           for r in PA.shared_iocs_between_channels(spark, folder).collect()}
    assert got == dict(pairs)

    distinct = defaultdict(set)
    for r in rows:
        for k in typed_iocs(r["text"]):
            distinct[r["channel"]].add(k)
    for r in PA.approx_distinct_iocs_per_channel(spark, folder).collect():
        e = len(distinct[r["channel"]])
        assert r["messages"] == msgs[r["channel"]]
        assert (r["distinct_iocs"] == 0) == (e == 0)
        assert abs(r["distinct_iocs"] - e) <= 0.05 * e


def analysed_rows(spark, folder):
    out = []
    for r in PB.parse_message_dates(spark, folder).join(
            read_table(spark, folder, "scraped_batches"), ["batch_file", "row_no"]).collect():
        d = r.asDict()
        try:
            d["compound"] = float(d["compound_sentiment"])
        except (TypeError, ValueError):
            d["compound"] = None
        d["channel"] = d["channel_name"].lower() if d["channel_name"] is not None else None
        out.append(d)
    return out


def sizes(t):
    if t is None:
        return 0, 0, 0
    return len(scanners.urls(t)), len(scanners.quads(t)), len(scanners.hashes(t))


def test_analyser_reports(spark, folder):
    rows = analysed_rows(spark, folder)
    stats = defaultdict(lambda: [0, [], 0, 0, 0])
    for r in rows:
        if r["channel"] is None:
            continue
        s = stats[r["channel"]]
        s[0] += 1
        if r["compound"] is not None:
            s[1].append(r["compound"])
        u, i, h = sizes(r["message"])
        s[2] += u
        s[3] += i
        s[4] += h
    order = sorted(stats, key=lambda c: (-stats[c][0], c))[:10]
    got = [(r["rank"], r["channel_name"], r["messages"], r["urls"], r["ip_addresses"], r["hashes"],
            r["compound_sentiment"]) for r in PB.channel_statistics(spark, folder).orderBy("rank").collect()]
    for (rank, name, n, u, i, h, c), want in zip(got, order):
        s = stats[want]
        assert (name, n, u, i, h) == (want, s[0], s[2], s[3], s[4])
        assert (c is None and not s[1]) or math.isclose(c, sum(s[1]) / len(s[1]), abs_tol=1e-12)
    assert [g[0] for g in got] == list(range(1, len(order) + 1))

    high = sorted((r for r in rows if r["compound"] is not None and r["compound"] <= -0.5),
                  key=lambda r: (r["compound"], r["batch_file"], r["row_no"]))[:5]
    got = PB.top_threats(spark, folder).orderBy("rank").collect()
    assert [(g["batch_file"], g["row_no"]) for g in got] == [(r["batch_file"], r["row_no"]) for r in high]
    for g, r in zip(got, high):
        assert g["message"] == r["message"][:500]
        assert g["urls"] == scanners.urls(r["message"])

    tot = [sum(sizes(r["message"])[k] for r in rows) for k in range(3)]
    ta = PB.threat_analysis(spark, folder).collect()[0]
    assert (ta["total_urls"], ta["total_ips"], ta["total_hashes"]) == tuple(tot)
    assert ta["total_messages"] == len(rows)
    assert dict(ta["top_channels"]) == {c: stats[c][0] for c in order}
    io = {r["profile"]: (r["total_urls"], r["total_ips"], r["total_hashes"])
          for r in PB.ioc_totals(spark, folder).collect()}
    assert io["analyze"] == tuple(tot)
    rep = PB.threat_report(spark, folder).collect()[0]
    assert rep["summary"]["total_messages"] == len(rows)
    assert [t["message"] for t in rep["top_threats"]] == [r["message"][:500] for r in high]
    assert [c["channel_name"] for c in rep["channel_statistics"]] == order
    assert rep["ioc_summary"]["total_urls"] == tot[0]


def test_quantiles_within_rank_error(spark, folder):
    rows = analysed_rows(spark, folder)
    vals = defaultdict(list)
    for r in rows:
        if r["channel"] is not None and r["compound"] is not None:
            vals[r["channel"]].append(r["compound"])
    for r in PB.approx_compound_quantiles(spark, folder).collect():
        v = sorted(vals[r["channel"]])
        assert r["scored"] == len(v)
        tol = max(1, math.ceil(0.01 * len(v)))
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            exact = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and any(abs(k - exact) <= tol for k in ranks)
