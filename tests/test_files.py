"""CSV batches, JSON documents and the consolidated dataset survive a write and a read."""

import os
import tempfile

from pyspark.sql import functions as F

from threatlens.operators import batches as B
from threatlens.operators import messages as M
from threatlens.operators import reports as R
from threatlens.plans import batches as PB
from threatlens.sources import files
from threatlens.sources.tables import read_table

AWKWARD = [
    "line one\nline two", 'a "quoted" word', "back\\slash", "emoji \U0001F600 and ‮RTL",
    "  edge spaces  ", "comma, inside", "", None,
]


def unreadable(spark, root):
    return sorted(r.batch_file for r in files.batch_files(spark, root).where("not readable").collect())


def awkward_rows(spark):
    rows = []
    for i, t in enumerate(AWKWARD):
        rows.append((str(i), "2024-01-02 03:04:05", t, f"chan {i}", None,
                     ["https://a.example"] if i % 2 else [], ["192.0.2.1", "2001:db8:0:0:0:0:0:1"] if i == 3 else [],
                     [], "{'neg': 0.0, 'neu': 1.0, 'pos': 0.0, 'compound': 0.0}", "0.0"))
    schema = ("sender_id string, date string, message string, channel_name string, "
              "affiliated_channel string, urls array<string>, ips array<string>, hashes array<string>, "
              "sentiment string, compound_sentiment string")
    return spark.createDataFrame(rows, schema)


def test_csv_round_trip_and_batch_size(spark):
    root = tempfile.mkdtemp(prefix="tl-csv-")
    df = awkward_rows(spark).repartition(1)
    first = files.write_message_batches(df, root, batch_size=3)
    second = files.write_message_batches(df, root, batch_size=3)
    assert first != second
    back = files.read_message_batches(spark, first)
    got = {r["sender_id"]: r for r in back.collect()}
    assert len(got) == len(AWKWARD)
    for i, t in enumerate(AWKWARD):
        r = got[str(i)]
        assert r["message"] == (t if t else None)
        assert r["urls"] == ("https://a.example" if i % 2 else None)
    per_file = back.groupBy("batch_file").count().collect()
    assert max(r["count"] for r in per_file) <= 3
    names_first = {r["batch_file"] for r in per_file}
    names_second = {r["batch_file"] for r in files.read_message_batches(spark, second).select("batch_file").distinct().collect()}
    local = first[len("file:"):] if first.startswith("file:") else first
    assert all(os.path.exists(os.path.join(local, n)) for n in names_first)
    assert names_first and names_second


def test_reordered_and_missing_columns_align(spark):
    root = tempfile.mkdtemp(prefix="tl-csv2-")
    with open(os.path.join(root, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write('Message,Sender ID,Date\n"multi\nline",7,2024-01-01 00:00:00\n')
    with open(os.path.join(root, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("Sender ID,Date,Message,Hashes\n8,2024-01-02 00:00:00,plain,abc\n")
    with open(os.path.join(root, "c.csv"), "w", encoding="utf-8") as fh:
        fh.write("no,header,here\n1,2,3\n")
    back = files.read_message_batches(spark, root)
    got = {r["batch_file"]: r for r in back.collect()}
    assert set(got) == {"a.csv", "b.csv"}
    assert got["a.csv"]["message"] == "multi\nline" and got["a.csv"]["sender_id"] == "7"
    assert got["a.csv"]["hashes"] is None and got["b.csv"]["hashes"] == "abc"
    assert got["a.csv"]["row_no"] == 1
    assert unreadable(spark, root) == ["c.csv"]


def test_union_aligns_by_name(spark, folder):
    df = read_table(spark, folder, "scraped_batches")
    a = df.where(F.col("row_no") % 2 == 0).drop("hashes")
    b = df.where(F.col("row_no") % 2 == 1).select(*reversed(df.columns))
    out = B.union_message_batches([a, b])
    assert out.count() == df.count()
    assert out.where((F.col("row_no") % 2 == 0) & F.col("hashes").isNotNull()).count() == 0


def test_json_report_round_trip(spark, folder):
    report = R.threat_report(read_table(spark, folder, "scraped_batches"), "2026-01-01T00:00:00Z")
    root = tempfile.mkdtemp(prefix="tl-json-")
    files.write_json_document(report, root)
    files.write_json_document(report, root)
    back = files.read_json_document(spark, root, R.THREAT_REPORT_SCHEMA)
    assert back.collect() == report.collect()


def test_consolidated_keeps_every_row(spark, folder):
    df = read_table(spark, folder, "scraped_batches")
    root = tempfile.mkdtemp(prefix="tl-cons-")
    files.consolidate(df, root)
    back = files.read_consolidated(spark, root).drop("day")
    assert back.select(*df.columns).exceptAll(df).count() == 0
    assert df.exceptAll(back.select(*df.columns)).count() == 0


def test_enriched_lists_split(spark, folder):
    rows = {(r["batch_file"], r["row_no"]): r for r in PB.read_enriched_messages(spark, folder).collect()}
    for r in read_table(spark, folder, "scraped_batches").collect():
        got = rows[(r["batch_file"], r["row_no"])]
        assert got["urls"] == [x for x in (r["urls"] or "").split(",") if x]
        assert got["hashes"] == [x for x in (r["hashes"] or "").split(",") if x]


def test_wide_batch_file_reads_completely(spark, tmp_path):
    # Made-up batch file whose message stands in the last of 17 columns.
    head = ",".join([f"Extra {i}" for i in range(15)] + ["Date", "Message"])
    (tmp_path / "wide.csv").write_text(head + "\n" + "x," * 15 + "2024-01-01 00:00:00,hello\n")
    (tmp_path / "short.csv").write_text("Message\nhi\n")
    (tmp_path / "other.csv").write_text("Note\nno message here\n")
    table = files.read_message_batches(spark, str(tmp_path))
    got = {r["batch_file"]: (r["message"], r["date"]) for r in table.collect()}
    assert got == {"wide.csv": ("hello", "2024-01-01 00:00:00"), "short.csv": ("hi", None)}
    assert unreadable(spark, str(tmp_path)) == ["other.csv"]


def test_files_without_records_are_readable(spark, tmp_path):
    (tmp_path / "day 1+2").mkdir()
    (tmp_path / "day 1+2" / "none.csv").write_text("Date,Message\n")
    (tmp_path / "day 1+2" / "one.csv").write_text("Date,Message\n,hi\n")
    (tmp_path / "empty.csv").write_text("")
    assert unreadable(spark, str(tmp_path)) == ["empty.csv"]
    assert files.batch_files(spark, str(tmp_path)).count() == 3
    assert [r.batch_file for r in files.read_message_batches(spark, str(tmp_path)).collect()] == ["day 1+2/one.csv"]
