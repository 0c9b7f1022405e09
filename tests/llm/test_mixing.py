"""The mix of sources: targets, words taken of each document, and the evenness of the order."""

from collections import defaultdict

import pytest

from threatlens.llm import mixing

SCHEMA = "doc_id long, source string, text string, key string"


def expected_targets(sizes, weights, share, repeats):
    """Deal all words by weight; what full sources leave is dealt again to the others."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), {s for s in sizes if weights.get(s) and sizes[s]}
    while left > 1e-6 and open_:
        total, dealt = sum(weights[s] for s in open_), left
        for source in sorted(open_, key=str):
            more = min(dealt * weights[source] / total, repeats * sizes[source] - target[source])
            target[source] += more
            left -= more
        open_ = {s for s in open_ if target[s] < repeats * sizes[s] - 1e-6}
    return target


@pytest.fixture(scope="module")
def mixed(spark):
    rows = [(i, "ab"[i % 2] if i % 7 else None, "w " * (i % 40), "clash") for i in range(400)]
    rows += [(1000, "tiny", "one two", ""), (1001, "void", None, ""), (1002, "void", "", ""), (1003, "huge", "x\t" * 30_000, ""),
             (1, "b", "w", ""), (1, "b", "w", ""), (None, "a", "without an id", ""), (1004, "left out", "no weight", "")]
    weights = {"a": 5, "b": 2, None: 1, "tiny": 5, "void": 2, "huge": 1}
    layout = mixing.lay_out(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(list(weights.items()), "source string, weight int"))
    mix = mixing.schedule(layout, block=64)
    return rows, weights, mixing.words_taken(layout, mix).collect(), mix.orderBy("slot", "place").collect()


def test_words_taken_meet_the_targets(mixed):
    rows, weights, taken, _ = mixed
    sizes = defaultdict(int)
    for _, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    targets = expected_targets(sizes, weights, 1.5, 2)
    assert sorted((r.doc_id or -1, r.source or "", r.size) for r in taken) == sorted((i or -1, s or "", len((t or "").split())) for i, s, t, _ in rows)
    sums = defaultdict(int)
    for row in taken:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sums[row.source] += row.taken
    assert all(abs(sums[s] - targets[s]) <= 1 for s in sizes)


def test_slots_are_equal_and_even(mixed):
    _, _, taken, mix = mixed
    slots = defaultdict(int)
    source = {}
    for row in mix:
        slots[row.slot] += row.n_words
        assert source.setdefault(row.slot, row.source) == row.source and row.first_word >= 0 and row.n_words > 0
    assert sum(words != 64 for words in slots.values()) <= len(set(source.values()))
    total = sum(r.taken for r in taken)
    for part in (0.25, 0.5, 0.75):  # every beginning of the mix holds the sources in the ratio of the whole
        first = sorted(slots)[: int(part * len(slots))]
        for name in ("a", "b", "huge"):
            share = sum(slots[s] for s in first if source[s] == name) / sum(slots[s] for s in first)
            assert share == pytest.approx(sum(r.taken for r in taken if r.source == name) / total, abs=6 / len(first))


def test_empty_table(spark):
    layout = mixing.lay_out(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "source string, weight int"))
    assert mixing.words_taken(layout, mixing.schedule(layout)).collect() == []
