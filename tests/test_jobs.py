"""The end-to-end jobs against Python expectations and their written outputs."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from threatlens.operators import messages as M
from threatlens.operators import reports as R
from threatlens.plans import jobs
from threatlens.sources import files
from threatlens.sources.tables import keyword_list, read_table

import scanners
from test_graph import current_rows, py_discover


def test_collect_job(spark, folder):
    out = tempfile.mkdtemp(prefix="tl-collect-")
    links = read_table(spark, folder, "initial_links")
    kws = keyword_list(read_table(spark, folder, "watch_keywords"))
    lex = M.merge_lexicon(read_table(spark, folder, "sentiment_terms")).select("term", "valence")
    res = jobs.collect(read_table(spark, folder, "chat_archive"), links, kws, lex, out)
    got = {(r["channel"], r["message_id"]): r for r in res["messages"].collect()}

    rows = current_rows(spark, folder)
    visited = py_discover(rows, [r.asDict() for r in links.collect()], kws, 2)
    low = [k.lower() for k in kws]
    expected = {}
    by_chan = {}
    for r in rows:
        by_chan.setdefault(r["channel"], []).append(r)
    for ch, msgs in by_chan.items():
        if ch not in visited:
            continue
        msgs.sort(key=lambda r: (r["ts"], r["message_id"]), reverse=True)
        for r in msgs[:1000]:
            if r["text"] and any(k in r["text"].lower() for k in low):
                expected[(ch, r["message_id"])] = r
    assert set(got) == set(expected)
    for key, r in expected.items():
        g = got[key]
        depth, _, parent_name = visited[key[0]]
        assert g["depth"] == depth and g["affiliated_channel"] == parent_name
        assert g["urls"] == scanners.origins(r["text"])
        assert g["ips"] == scanners.addresses(r["text"])
        assert g["hashes"] == scanners.hashes(r["text"])
        assert g["message"] == r["text"]

    batches = files.read_message_batches(spark, res["batches"])
    assert batches.count() == len(expected)
    assert max(r["count"] for r in batches.groupBy("batch_file").count().collect()) <= 100
    report = files.read_json_document(spark, f"{out}/report", R.collection_report(batches).schema)
    assert report.collect()[0]["total_messages"] == len(expected)
    consolidated = files.read_consolidated(spark, f"{out}/consolidated")
    assert consolidated.count() == len(expected)


def test_export_job(spark, folder):
    b = read_table(spark, folder, "scraped_batches")
    out = tempfile.mkdtemp(prefix="tl-export-")
    res = jobs.export(b, R.threat_report(b, "2026-01-01T00:00:00Z"), out, "2026-01-01T00:00:00Z")
    table = res["objects"]
    counts = {r["object_type"]: r["count"] for r in table.groupBy("object_type").count().collect()}
    dated = M.parse_message_dates(b)
    channels = dated.where(F.col("channel_name").isNotNull()).select("channel_name").distinct().count()
    assert counts["identity"] == 1 and counts["report"] == 1
    assert counts["threat-actor"] == counts["campaign"] == counts["relationship"] == channels
    assert res["rejected"] == b.count() - dated.count()
    path = res["bundles"]
    local = path[len("file:"):] if path.startswith("file:") else path
    parts = sorted(name for name in os.listdir(local) if name.startswith("part-"))
    bundle = json.loads("".join(open(os.path.join(local, name), encoding="utf-8").read() for name in parts))
    assert bundle["type"] == "bundle"
    ids = {o["id"] for o in bundle["objects"]}
    assert sorted(next(o for o in bundle["objects"] if o["type"] == "report")["object_refs"]) == sorted(
        o["id"] for o in bundle["objects"] if o["type"] != "report")
    assert len(ids) == len(bundle["objects"]) == table.count()
    for o in bundle["objects"]:
        refs = [*o.get("object_refs", []), *(o[k] for k in ("source_ref", "target_ref") if k in o)]
        assert ids.issuperset(refs)


def test_analyze_job(spark, folder):
    b = read_table(spark, folder, "scraped_batches")
    lex = M.base_lexicon(read_table(spark, folder, "sentiment_terms"))
    out = tempfile.mkdtemp(prefix="tl-analyze-")
    res = jobs.analyze(b, lex, out, "2026-01-01T00:00:00Z")
    result = res["messages"]
    assert result.count() == M.parse_message_dates(b).count()
    timeline = spark.read.parquet(res["timeline"])
    assert timeline.count() == M.parse_message_dates(b).select(F.to_date("ts")).distinct().count()
    report = files.read_json_document(spark, f"{out}/report", R.THREAT_REPORT_SCHEMA).collect()[0]
    assert report["summary"]["total_messages"] == result.count()
