"""Runs of repeated words against a search that tries every period at every word."""

import hashlib
import random

from threatlens.llm.repetitions import find_runs, summarised


def all_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period) and not any(
                    period % shorter == 0 and words[start : end - shorter] == words[start + shorter : end] for shorter in range(1, period)):
                found.append((start, end - start, period))
            start = max(end - period + 1, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in repeated)


def test_runs_equal_brute_force(spark):
    pick = random.Random(3)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "x y\x1fz " * 6, "the end " * 5000]
    for _ in range(150):
        words = []
        while len(words) < pick.randrange(5, 150):
            stretch = [pick.choice("abc") for _ in range(pick.randrange(1, 12))]
            words += (stretch * 9)[: pick.randrange(1, 8 * len(stretch))]
        texts.append(pick.choice([" ", "\t", "\r\n"]).join(words))
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts + texts[:3])], "doc_id long, text string, runs string")
    found, summed = find_runs(rows), {r.doc_id: r for r in summarised(find_runs(rows)).collect()}
    assert found.count() == len(texts) + 3
    for row in found.collect():
        words = [w.decode() for w in ((texts + texts[:3])[row.doc_id] or "").encode().split()]
        want = [(0, 10_000, 2)] if len(words) == 10_000 else all_runs(words)
        assert [tuple(run) for run in row.runs] == want
        assert row.collapsed == without_repeats(words, want)
        total = summed[row.doc_id]
        best = min(want, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        assert (total.n_runs, total.start, total.length, total.period) == (len(want), *best)
        assert total.exponent_milli == (1000 * best[1] // best[2] if want else None)
        assert total.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in want).encode()).hexdigest()
        assert total.collapsed_sha256 == hashlib.sha256(row.collapsed.encode()).hexdigest()


def test_empty_table(spark):
    assert summarised(find_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
