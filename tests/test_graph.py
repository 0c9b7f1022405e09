"""Channel graph queries against a plain Python breadth-first search over collected rows."""

import re
from collections import defaultdict

from threatlens.operators import graph as G
from threatlens.plans import archive as PA
from threatlens.sources.tables import read_table

from scanners import mentions

HANDLE = re.compile(r"[a-zA-Z]\w{3,30}[a-zA-Z\d]")


def py_handle(link):
    s = link.strip()
    if s.startswith("https://t.me/") or s.startswith("https://telegram.me/"):
        name = s.split("/")[-1]
    elif s.startswith("@"):
        name = s[1:]
    else:
        name = s
    return "@" + name if HANDLE.fullmatch(name) else None


def current_rows(spark, folder):
    return [r.asDict() for r in PA.current(spark, folder).collect()]


def py_edges(rows, keywords, n=1000):
    kws = {k.lower() for k in keywords}
    by_chan = defaultdict(list)
    for r in rows:
        by_chan[r["channel"]].append(r)
    edges = []
    for ch, msgs in by_chan.items():
        msgs.sort(key=lambda r: (r["ts"], r["message_id"]), reverse=True)
        for r in msgs[:n]:
            t = r["text"]
            if not t or not any(k in t.lower() for k in kws):
                continue
            name = r["channel_title"] if r["channel_title"] is not None else str(r["channel_id"])
            for h in mentions(t):
                edges.append((ch, r["message_id"], r["ts"], h, name))
    return edges


def py_discover(rows, links, keywords, depth):
    chans = {r["channel"] for r in rows}
    seeds = {py_handle(l["link"])[1:].lower() for l in links
             if l["role"] == "initial" and py_handle(l["link"])}
    visited = {c: (0, None, None) for c in chans if c.lower() in seeds}
    edges = py_edges(rows, keywords)
    frontier = set(visited)
    for k in range(1, depth):
        best = {}
        for src, mid, ts, dst, name in edges:
            if src not in frontier:
                continue
            for c in chans:
                if c.lower() == dst[1:].lower() and c not in visited:
                    key = (ts, src, mid)
                    if c not in best or key > best[c][0]:
                        best[c] = (key, src, name)
        if not best:
            break
        for c, (_, src, name) in best.items():
            visited[c] = (k, src, name)
        frontier = set(best)
    return visited


def test_discovery_matches_python_bfs(spark, folder):
    rows = current_rows(spark, folder)
    links = [r.asDict() for r in read_table(spark, folder, "initial_links").collect()]
    kws = [r["keyword"] for r in read_table(spark, folder, "watch_keywords").collect()]
    got = {(r["d"], r["channel"]): (r["depth"], r["parent"])
           for r in PA.discover_channels(spark, folder).collect()}
    expected = {}
    for d in (2, 4):
        for c, (k, parent, _) in py_discover(rows, links, kws, d).items():
            expected[(d, c)] = (k, parent)
    assert got == expected
    prov = {(r["channel"], r["message_id"]): r["affiliated_channel"]
            for r in PA.attach_channel_provenance(spark, folder).collect()}
    visited = py_discover(rows, links, kws, 2)
    exp_prov = {(r["channel"], r["message_id"]): visited[r["channel"]][2]
                for r in rows if r["channel"] in visited}
    assert prov == exp_prov


def test_edges_and_frontier(spark, folder):
    rows = current_rows(spark, folder)
    links = [r.asDict() for r in read_table(spark, folder, "initial_links").collect()]
    kws = [r["keyword"] for r in read_table(spark, folder, "watch_keywords").collect()]
    edges = py_edges(rows, kws)
    got = sorted((r["src"], r["message_id"], r["dst"]) for r in PA.channel_mention_edges(spark, folder).collect())
    assert got == sorted((e[0], e[1], e[3]) for e in edges)
    processed = {py_handle(l["link"])[1:].lower() for l in links
                 if l["role"] == "initial" and py_handle(l["link"])}
    counts = defaultdict(int)
    for e in edges:
        counts[e[3][1:].lower()] += 1
    expected = {h: c for h, c in counts.items() if h not in processed}
    assert {r["handle"]: r["mentions"] for r in PA.channel_frontier(spark, folder).collect()} == expected


def test_mention_degrees(spark, folder):
    rows = current_rows(spark, folder)
    chans = {r["channel"] for r in rows}
    out, inc, inm, touched = defaultdict(set), defaultdict(set), defaultdict(set), set()
    for r in rows:
        if r["text"] is None:
            continue
        for h in mentions(r["text"]):
            key = h[1:].lower()
            touched.add(r["channel"])
            self_edge = key == r["channel"].lower()
            if not self_edge:
                out[r["channel"]].add(key)
            for c in chans:
                if c.lower() == key:
                    touched.add(c)
                    if not self_edge:
                        inc[c].add(r["channel"])
                        inm[c].add((r["channel"], r["message_id"]))
    expected = {c: (len(out[c]), len(inc[c]), len(inm[c])) for c in touched}
    got = {r["channel"]: (r["out_degree"], r["in_degree"], r["in_mentions"])
           for r in PA.channel_mention_degrees(spark, folder).collect()}
    assert got == expected


def test_cycle_and_depth_limit(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = [("aaaaa", -1, "A", 1, 1, t, "threat see @bbbbb", t, None),
            ("bbbbb", -2, "B", 1, 1, t, "threat see @ccccc", t, None),
            ("ccccc", -3, None, 1, 1, t, "threat see @aaaaa and @ghost_chan", t, None)]
    schema = ("channel string, channel_id long, channel_title string, message_id long, "
              "sender_id long, ts timestamp, text string, fetched_at timestamp, edit_ts timestamp")
    cur = spark.createDataFrame(rows, schema)
    links = spark.createDataFrame([("@aaaaa", "initial")], "link string, role string")
    v2 = {r["channel"]: (r["depth"], r["parent"], r["parent_name"])
          for r in G.discover(cur, links, ["threat"], 2).collect()}
    assert v2 == {"aaaaa": (0, None, None), "bbbbb": (1, "aaaaa", "A")}
    v4 = {r["channel"]: r["depth"] for r in G.discover(cur, links, ["threat"], 4).collect()}
    assert v4 == {"aaaaa": 0, "bbbbb": 1, "ccccc": 2}


def test_newest_limit_applies_before_filters(spark):
    import datetime as dt

    from threatlens.operators.graph import passing_messages

    rows = [("chan1", i, dt.datetime(2024, 1, i), "threat" if i == 1 else "calm") for i in (1, 2, 3)]
    df = spark.createDataFrame(rows, "channel string, message_id long, ts timestamp, text string")
    assert passing_messages(df, ["threat"], n=2).count() == 0
    assert passing_messages(df, ["threat"], n=3).count() == 1
