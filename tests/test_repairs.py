"""Repaired indicator lists against plain scanners, and a dataset of which only wrong days are rewritten."""

import scanners
from threatlens.plans import batches
from threatlens.sources.tables import read_table


def test_differences_equal_plain_scan(spark, folder):
    want = []
    for r in read_table(spark, folder, "scraped_batches").collect():
        fresh = [scanners.origins(r.message or ""), scanners.addresses(r.message or ""), scanners.hashes(r.message or "")]
        stored = [[v for v in (text or "").split(",") if v] for text in (r.urls, r.ip_addresses, r.hashes)]
        missing = sorted({v for new, old in zip(fresh, stored) for v in set(new) - set(old)})
        surplus = sorted({v for new, old in zip(fresh, stored) for v in set(old) - set(new)})
        if missing or surplus:
            want.append((r.batch_file, r.row_no, *fresh, missing, surplus))
    found = [tuple(r) for r in batches.backfill_stored_indicators(spark, folder).collect()]
    assert sorted(found) == sorted(want) and want
