"""Stored messages and cursor after several deliveries, against the same steps on plain dicts."""

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_rows
from threatlens.operators import deliveries
from threatlens.plans import archive as plans
from threatlens.sources import archive as AR
from threatlens.sources import files
from threatlens.sources.tables import read_table


def replay(rows):
    """Reports, messages and cursor after applying the rows quarter by quarter."""
    stored, cursor, reports = {}, {}, {}
    for quarter in sorted({(r.fetched_at.year, (r.fetched_at.month - 1) // 3) for r in rows}):
        delivered = [r for r in rows if (r.fetched_at.year, (r.fetched_at.month - 1) // 3) == quarter]
        newest = {}
        for r in sorted(delivered, key=lambda r: r.fetched_at):
            newest[r.channel, r.message_id] = r
        count = dict.fromkeys(("added", "edited", "unchanged", "late"), 0)
        for key, r in newest.items():
            count["added" if key not in stored else "unchanged" if stored[key].text == r.text else "edited"] += 1
            count["late"] += key not in stored and r.channel in cursor and r.ts <= cursor[r.channel]
        stored |= newest
        for r in delivered:
            cursor[r.channel] = max(cursor.get(r.channel, r.ts), r.ts)
        reports[dt.date(quarter[0], 3 * quarter[1] + 1, 1)] = {"delivered": len(newest), **count}
    return reports, stored, cursor


def test_deliveries_one_after_another(spark, folder):
    archive = read_table(spark, folder, "chat_archive")
    reports, stored, cursor = replay(archive.collect())
    found = {r.quarter_start: r.asDict() for r in plans.sync_archive_deliveries(spark, folder).collect()}
    assert {q: {k: v for k, v in r.items() if k != "quarter_start"} for q, r in found.items()} == reports
    assert sum(r["added"] for r in found.values()) == len(stored)


def test_store_keeps_both_tables_and_repeats_change_nothing(spark, folder, tmp_path):
    archive, root = read_table(spark, folder, "chat_archive"), str(tmp_path / "store")
    _, stored, cursor = replay(archive.collect())
    later = F.col("fetched_at") >= F.lit("2025-01-01").cast("timestamp")
    plans.apply_delivery(spark, root, archive.where(~later))

    def tables():
        last = files.latest_snapshot(spark, root)
        return spark.read.parquet(f"{last}/messages"), spark.read.parquet(f"{last}/cursor")

    plans.apply_delivery(spark, root, archive.where(later))
    messages, channels = tables()
    assert spark_rows(messages) == spark_rows(AR.current_messages(archive)) and messages.count() == len(stored)
    assert {r.channel: r.last_ts for r in channels.collect()} == cursor
    before = [spark_rows(t) for t in tables()]
    again = plans.apply_delivery(spark, root, archive.where(later))
    assert again["added"] == again["edited"] == again["late"] == 0 and again["delivered"] == again["unchanged"]
    assert [spark_rows(t) for t in tables()] == before


def test_only_messages_delivered_again_are_merged(spark, monkeypatch):
    """Other stored messages go on as they are; with too many to broadcast, all are merged alike."""
    columns = "channel string, channel_id long, channel_title string, message_id long, sender_id long, ts timestamp, text string, fetched_at timestamp, edit_ts timestamp"
    at = [dt.datetime(2025, 1, day) for day in (1, 2, 3)]
    stored = spark.createDataFrame([("a", 1, "A", i, 7, at[0], f"text {i}", at[1], None) for i in range(50)], columns)
    delivery = spark.createDataFrame([("a", 1, "A", i, 7, at[0], "new text", at[2], None) for i in (3, 60)], columns)
    cursor = spark.createDataFrame([("a", at[0])], "channel string, last_ts timestamp")
    sizes, merged = [], deliveries._merged
    monkeypatch.setattr(deliveries, "_merged", lambda old, *rest: (sizes.append(old.count()), merged(old, *rest))[1])
    found = deliveries.merge_delivery(stored, cursor, delivery)
    assert sizes == [1]
    assert {(r.message_id, r.outcome, r.late) for r in found.where("outcome is not null").collect()} == {(3, "edited", False), (60, "added", True)}
    monkeypatch.setattr(deliveries, "AGAIN_LIMIT", 0)
    assert spark_rows(deliveries.merge_delivery(stored, cursor, delivery)) == spark_rows(found) and found.count() == 51


def test_broken_run_leaves_no_trace(spark, tmp_path):
    root = str(tmp_path / "store")
    files.commit_tables({"messages": spark.range(1), "cursor": spark.range(1)}, root)
    complete = files.latest_snapshot(spark, root)
    spark.range(2).write.parquet(f"{root}/snapshot-99999999999999999999-broken/messages")  # its cursor was never written
    assert files.latest_snapshot(spark, root) == complete


def test_versions_merge_into_the_stored_table(spark, folder):
    archive = read_table(spark, folder, "chat_archive")
    assert spark_rows(plans.latest_message_versions(spark, folder)) == spark_rows(AR.latest_message_versions(archive))
