"""Periodic runs against a search over all periods. All texts are made up for the test."""

import hashlib
import random
import re

import numpy as np

from tickboard.llm.periodic_runs import find_periodic_runs, run_report, runs_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(w, least, times):
    """(start, length, period) of every run, by start and period."""
    found = set()
    for q in range(1, len(w) // times + 1):
        start = 0
        for i in range(q, len(w) + 1):
            if i == len(w) or w[i] != w[i - q]:
                if i - start >= max(least, times * q) and not any(r[0] <= start and r[0] + r[1] >= i and q % r[2] == 0 for r in found):
                    found.add((start, i - start, q))
                start = i - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_trees_find_every_run():
    rng = random.Random(6)
    for _ in range(400):
        values = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.5:
            values += values[-rng.randint(1, 9) :] * rng.randint(1, 5)
        got = [tuple(r) for r in runs_of(np.array(values, dtype=np.int64), 4, 2).tolist()]
        assert sorted(got, key=lambda r: (r[0], r[2])) == all_runs(values, 4, 2)


def made_up_texts():
    rng = random.Random(9)
    word = lambda: rng.choice(["la", "lo", "é", "日本", "x1"]) + rng.choice(["", "n", "s"])
    text = lambda n: " ".join(word() for _ in range(n))
    texts = [None, "", " \n\t", "one", text(300), "again " * 23, "again " * 24, "a b " * 12, "a\nb  " * 12 + "a"]
    for _ in range(120):
        parts = [text(rng.randint(0, 40)), " ".join([text(rng.randint(1, 12))] * rng.randint(1, 9)), text(rng.randint(0, 9))]
        texts.append(rng.choice([" ", "\n"]).join(parts * rng.randint(1, 4)))
    return [*texts, "the same line again\n" * 5000, texts[-1]]


def expected(text):
    w = WORD.findall(text or "")
    runs = all_runs(w, 24, 3) if len(w) < 5000 else [(0, len(w), 4)]
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return runs, " ".join(x for i, x in enumerate(w) if i not in gone)


def test_runs_of_texts(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i, [1]) for i, t in enumerate(texts)], "doc_id long, text string, start long, runs array<int>")
    got = {r[0]: ([tuple(x) for x in r[1]], r[2]) for r in find_periodic_runs(docs).collect()}
    want = {i: expected(t) for i, t in enumerate(texts)}
    assert got == want
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for row in run_report(docs).collect():
        runs, kept = want[row["doc_id"]]
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        assert tuple(row[1:6]) == (len(runs), *best, best[1] and 1000 * best[1] // best[2])
        assert tuple(row[6:]) == (sha("".join("%d,%d,%d\n" % r for r in runs)), sha(kept))


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert run_report(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(1, "no " * 30), (1, "no " * 30), (None, None)], schema)
    assert sorted((r["doc_id"] or 0, r["n_runs"], r["length"]) for r in run_report(twice).collect()) == [(0, 0, None), (1, 1, 30), (1, 1, 30)]
