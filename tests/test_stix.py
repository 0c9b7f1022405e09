"""STIX export: deterministic ids, resolvable references, bundle packing."""

import json
import uuid

from pyspark.sql import functions as F

from threatlens.functions.stix_ids import NAMESPACE, uuid5
from threatlens.operators import reports as R
from threatlens.operators import stix as S
from threatlens.sources.tables import read_table

AS_OF = "2026-01-01T00:00:00Z"


def test_uuid5_matches_python(spark):
    names = ["a", "campaign:Ünïcode 😀", "", "x" * 500]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(uuid5(F.col("n"))).collect()]
    assert got == [str(uuid.uuid5(NAMESPACE, n)) for n in names]


def test_objects_resolve_and_bundle(spark, folder):
    b = read_table(spark, folder, "scraped_batches")
    objs = S.stix_objects(b, R.threat_report(b, AS_OF), AS_OF)
    rows = objs.collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids))
    idset = set(ids)
    for r in rows:
        o = json.loads(r["json"])
        assert o["id"] == r["id"] and o["type"] == r["type"] and o["spec_version"] == "2.1"
        for ref in o.get("object_refs", []) + [o.get("source_ref"), o.get("target_ref")]:
            assert ref is None or ref in idset
    report = [json.loads(r["json"]) for r in rows if r["type"] == "report"][0]
    assert sorted(report["object_refs"]) == sorted(i for i in ids if i != report["id"])
    again = {r["id"] for r in S.stix_objects(b, R.threat_report(b, AS_OF), AS_OF).collect()}
    assert again == idset
    bundles = S.stix_bundles(objs, max_objects=97).collect()
    counts = sorted(r["object_count"] for r in bundles)
    assert sum(counts) == len(rows) and all(c == 97 for c in counts[1:]) and counts[0] >= 1
    inside = [o["id"] for r in bundles for o in json.loads(r["json"])["objects"]]
    assert sorted(inside) == sorted(ids)


def test_indicator_names_and_escaping(spark):
    rows = [("f", 1, "2024-01-02 03:04:05", "https://a.example/x?q='1',https://a.example/x?q='1'",
             "192.0.2.1,2001:db8:0:0:0:0:0:1", "d41d8cd98f00b204e9800998ecf8427e", "-0.5", "Chan")]
    schema = ("batch_file string, row_no long, date string, urls string, ip_addresses string, "
              "hashes string, compound_sentiment string, channel_name string")
    ind = {r["pos"]: r for r in S.stix_indicators(spark.createDataFrame(rows, schema)).collect()}
    assert ind[0]["id"] != ind[1]["id"]
    assert ind[0]["name"] == "URL - a.example" and ind[0]["pattern"] == "[url:value = 'https://a.example/x?q=\\'1\\'']"
    assert ind[2]["pattern"] == "[ipv4-addr:value = '192.0.2.1']" and ind[3]["name"].startswith("IPv6 - ")
    assert ind[4]["name"] == "MD5 Hash - d41d8cd9..." and ind[4]["confidence"] == 85
    assert ind[0]["valid_from"] == "2024-01-02T03:04:05Z"
