"""Near copies, repeated passages, benchmark leaks and near vectors against brute force."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from threatlens import keys
from threatlens.llm import decontamination, near_copies, passages, vectors

PICK = random.Random(5)
VOCABULARY = ["".join(PICK.choices("abcdefghij", k=5)) for _ in range(3000)]


def prose(n):
    return PICK.choices(VOCABULARY, k=n)


def edited(words, places):
    words = list(words)
    for at in PICK.sample(range(len(words)), places):
        words[at] = PICK.choice(VOCABULARY)
    return words


def shingle_set(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    if len(words) < length:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def expected_groups(rows, length):
    sets = {i: shingle_set(t, length) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_only_values_of_several_sketches_are_listed(documents, monkeypatch):
    listed, pairs = [], near_copies._likely_pairs
    monkeypatch.setattr(near_copies, "_likely_pairs", lambda rows, similar: (listed.append(rows.count()), pairs(rows, similar))[1])
    rows = [(i, " ".join(prose(120))) for i in range(100)]
    rows.append((100, rows[0][1] + " more"))
    found = near_copies.near_copies(documents(rows)).where("not kept").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(100, 0)]
    assert listed[0] < 100  # of 3,000


def test_each_task_has_one_python_process(documents, monkeypatch):
    plans, pairs = [], near_copies._likely_pairs
    monkeypatch.setattr(near_copies, "_likely_pairs", lambda rows, similar: (
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString()), pairs(rows, similar))[1])
    near_copies.near_copies(documents([(i, " ".join(prose(60))) for i in range(20)]))
    assert plans[0].count("MapInArrow") == 1


def test_key_filter_has_room_for_its_keys(spark, monkeypatch):
    monkeypatch.setattr(keys, "FILTER_BITS", 1 << 15)
    rows = spark.range(60_000).selectExpr("xxhash64(if(id < 40000, id div 2, id)) key")
    table = keys.recurring(rows, F.col("key"))
    twice, once = (np.array([r.key for r in rows.groupBy("key").count().where(f"count = {n}").collect()]) for n in (2, 1))
    assert keys.may_hold(table, twice).all()
    assert keys.may_hold(table, once).mean() < 0.15


def test_near_copies_equal_brute_force(documents):
    base = prose(150)
    rows = [(i, " ".join(edited(base, i % 7))) for i in range(60)]  # more than one long list
    rows += [(100 + i, " ".join(prose(80))) for i in range(20)]
    rows += [(200, rows[70][1].upper()), (201, None), (202, ""), (203, " \n"), (204, "one two"), (205, "One  two"), (206, "one")]
    found = near_copies.near_copies(documents(rows), length=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(rows, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_a_passage_in_many_unlike_documents_joins_none(documents, monkeypatch):
    """Also where the passage counts as rare, as it does in a large table."""
    monkeypatch.setattr(near_copies, "_busy_slots", lambda sketched: np.zeros(near_copies.SLOTS, np.int64))
    passage, base = prose(30), prose(100)
    rows = [(i, " ".join(prose(60) + passage + prose(60))) for i in range(60)]
    rows += [(100 + i, " ".join(edited(base, 2))) for i in range(40)]
    sketched = near_copies.sketches(documents(rows), 4)
    pairs = near_copies._likely_pairs(near_copies._rare_values(sketched), 80).collect()
    assert {i for r in pairs for i in (r.vid_a, r.vid_b)} == set(range(100, 140))


def test_marks_tell_how_alike_sets_are():
    make = np.random.default_rng(4)
    differ = []
    for _ in range(300):
        values = make.integers(0, 1 << 64, 100, dtype=np.uint64)  # the first and the last 90: 80 of 100 in common
        marks = near_copies._marks(np.concatenate([values[:90], values[10:], make.permutation(values)[:9]]), np.array([0, 90, 180, 189]))
        assert near_copies._alike(marks[:, :1], marks[:, 1:]).tolist() == [True, False]
        differ.append(np.unpackbits((marks[:, 0] ^ marks[:, 1]).view(np.uint8)).sum())
    assert abs(np.mean(differ) - near_copies.MARKS / 10) < 1


def test_near_copies_of_nothing_and_of_repeated_rows(documents):
    assert near_copies.near_copies(documents([])).count() == 0
    text = " ".join(prose(30))
    found = near_copies.near_copies(documents([(4, text), (4, text), (9, text), (None, text)])).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(4, 4), (9, 4)]


def test_repeated_passages(documents):
    shared, fuzzy = prose(60), prose(120)
    rows = [
        (1, " ".join(prose(40) + shared + prose(40))), (2, " ".join(prose(10) + shared + prose(90))),
        (3, " ".join(fuzzy)), (4, " ".join(prose(30) + edited(fuzzy, 6) + prose(5))),
        (5, " ".join(prose(200))), (6, None), (7, ""), (8, " ".join(shared[:40] + prose(60)))]
    docs = documents(rows)
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert set(found) == {2, 4}
    assert (found[2].start, found[2].end, found[2].source_ids) == (10, 70, [1])
    assert abs(found[4].start - 30) <= 8 and abs(found[4].end - 150) <= 8 and found[4].source_ids == [3]
    left = {r.doc_id: r for r in passages.remove_passages(docs, passages.repeated_passages(docs)).collect()}
    assert left[2].text.split() == rows[1][1].split()[:10] + rows[1][1].split()[70:]
    assert left[2].n_chars == len(left[2].text) and left[2].source == "made up"
    assert {i: left[i].text for i in (1, 5, 6, 7)} == {i: dict(rows)[i] for i in (1, 5, 6, 7)}


def test_passages_around_a_replaced_paragraph(documents):
    head, tail = prose(60), prose(60)
    rows = [(1, " ".join(head + prose(50) + tail)), (2, " ".join(head + prose(50) + tail))]
    found = passages.repeated_passages(documents(rows)).collect()
    assert sorted((r.doc_id, r.start, r.end) for r in found) == [(2, 0, 60), (2, 110, 170)]


def test_passages_with_a_fifth_of_the_words_changed(documents):
    rows = []
    for i in range(60):
        passage = prose(50)
        changed = list(passage)
        for at in range(2, 50, 5) if i % 2 else PICK.sample(range(2, 48), 10):
            changed[at] = "changed"
        rows += [(i, " ".join(prose(20) + passage + prose(20))), (100 + i, " ".join(prose(30) + changed + prose(20)))]
    found = {r.doc_id: r for r in passages.repeated_passages(documents(rows)).collect()}
    assert all(r.source_ids == [i - 100] and abs(r.start - 30) <= 3 and abs(r.end - 80) <= 3 for i, r in found.items())
    assert len(found) >= 57


def test_passages_have_one_source(documents):
    lines = [prose(15) for _ in range(8)]
    rows = [(i, " ".join(prose(30) + line + prose(30))) for i, line in enumerate(lines)]
    rows.append((20, " ".join(prose(20) + sum(lines[:4], []) + prose(20))))  # no other document has these lines in a row
    rows += [(i, " ".join(prose(i) + sum(lines[4:], []) + prose(20))) for i in (30, 31)]
    found = passages.repeated_passages(documents(rows)).collect()
    assert [(r.doc_id, r.start, r.end, r.source_ids) for r in found] == [(31, 31, 91, [30])]


def test_passages_of_an_empty_table(documents):
    assert passages.repeated_passages(documents([])).count() == 0


def test_leaks_in_any_order(spark, documents):
    items = [prose(30), prose(25), ["tiny", "item"]]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(7, None), (8, "")], "item_id long, text string")
    turned = items[0][15:] + prose(20) + items[0][:15]
    rows = [(1, " ".join(prose(50) + items[1] + prose(9))), (2, " ".join(turned)), (3, " ".join(items[0][:15] + prose(40))),
            (4, "tiny item"), (5, "a tiny item"), (6, None), (7, " ".join(prose(300)))]
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(documents(rows), benchmark).collect()}
    assert set(found) == {(1, 1), (2, 0), (4, 2)}
    assert found[2, 0].coverage == 1 and found[2, 0].tiles == 2
    assert decontamination.find_leaks(documents(rows), benchmark.limit(0)).count() == 0


def test_leaks_of_repeated_phrases(spark, documents):
    phrase = prose(5)
    benchmark = spark.createDataFrame([(1, " ".join(phrase * 8)), (2, "again " * 30)], "item_id long, text string")
    rows = [(1, " ".join(prose(20) + phrase * 8)), (2, "so " + "again " * 30), (3, " ".join(prose(50)))]
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(rows), benchmark).collect()} == {(1, 1), (2, 2)}


def test_a_common_phrase_makes_no_pairs(spark, documents, monkeypatch):
    phrase, joined = "which of the following is".split(), []
    benchmark = spark.createDataFrame([(i, " ".join(phrase + prose(15))) for i in range(300)], "item_id long, text string")
    rows = [(i, " ".join(prose(10) + phrase + prose(10))) for i in range(300)] + [(999, "so " + benchmark.first().text)]
    tiled = decontamination.map_batches
    monkeypatch.setattr(decontamination, "map_batches", lambda df, *rest: (joined.append(df), tiled(df, *rest))[1])
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(rows), benchmark).collect()] == [(999, 0)]
    assert joined[-1].count() == 1  # compared word by word


def test_tiles_do_not_overlap():
    item, text = np.array([1, 2, 3, 4, 5, 6, 7], np.uint64), np.array([4, 5, 6, 7, 0, 1, 2, 3, 4], np.uint64)
    assert decontamination.tile(item, text, 3) == [(0, 5, 4), (4, 1, 3)]


def test_near_vectors_equal_brute_force(spark):
    make = np.random.default_rng(2)
    centres = make.standard_normal((8, 16))
    rows = [(i, (centres[i % 8] + 0.25 * make.standard_normal(16)).tolist()) for i in range(400)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0] * 3), (906, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vectors.near_vectors(table).collect()}
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in [*rows, odd[-1]]}
    ids, units = list(good), np.stack(list(good.values()))
    exact = dict(zip(ids, ((units @ units.T >= 0.9).sum(axis=1) - 1).tolist(), strict=True))
    assert set(found) == {i for i, _ in rows + odd}
    assert all(found[i] == 0 for i, _ in odd[:-1])
    assert all(found[i] <= exact[i] for i in exact)
    assert sum(found.values()) >= 0.9 * sum(exact.values())
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_more_tables_for_more_vectors():
    assert vectors.tables_for(5, 0.9) == vectors.TABLES
    for bits in (8, 12, 18, 26):
        together = (1 - np.arccos(0.9) / np.pi) ** bits
        assert 1 - (1 - together) ** vectors.tables_for(bits, 0.9) >= vectors.MET - 1e-9


def test_isolated_pairs_need_new_planes(spark, monkeypatch):
    """Pairs without common neighbours, of which the first tables miss many."""
    monkeypatch.setattr(vectors, "TABLES", 1)
    monkeypatch.setattr(vectors, "MET", 0.3)
    monkeypatch.setattr(vectors, "LEAF", 8)
    make = np.random.default_rng(3)
    one = make.standard_normal((400, 24))
    pairs = np.stack([one, one + 0.4 * make.standard_normal(one.shape)], axis=1).reshape(800, 24)
    found = vectors.near_vectors(spark.createDataFrame(list(enumerate(pairs.tolist())), "vec_id long, embedding array<double>")).collect()
    unit = pairs / np.linalg.norm(pairs, axis=1, keepdims=True)
    assert sum(r.n_links for r in found) >= 0.9 * ((unit @ unit.T >= 0.9).sum() - 800)


def test_full_neighbour_lists_hide_no_group(spark):
    a, b = [1.0, 0.0, 0.0], [0.92, (1 - 0.92**2) ** 0.5, 0.0]
    rows = [(i, [*(a if i % 2 else b)[:2], 0.001 * (i // 4)]) for i in range(48)]  # twelve of each kind, and each twice
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(47, 0)}
