"""Personal data on made-up texts; every address and number in them is invented for the test."""

import random
import re

import numpy as np
import pytest

from tickboard.llm import personal_data
from tickboard.llm.boosting import fit_trees, least_margin
from tickboard.llm.personal_data import find_personal_data, learn_personal_data, pattern_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, digits[::-1])):
        d = d * 2 if i % 2 else d
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    """Every pattern searched from each place on, with its check."""
    found = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits or "1"),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), k, m.end()))
    return sorted(found)


def card(rng, sound=True):
    while luhn(digits := "".join(rng.choice("0123456789") for _ in range(16))) != sound:
        pass
    return digits


def test_known_forms():
    rng = random.Random(1)
    parts = ["a.b", "@", "x-1", ".", "_d", "é", " ", "+", "1", "255", "256", "0007", "(0)", "-", "4111 1111 1111 1111", "\n", "%", "12.0.0.1"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("a" * 300_000 + "@") == pattern_spans("9" * 300_000) == []


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    names, words = ["ana", "bo.li", "carl_7", "dee"], ["the", "river", "ran", "at", "noon.", "Then", "over", "3.5", "hills", "in", "1987", "dot"]
    say = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(4, 30)))
    made = [
        lambda: f"mail {rng.choice(names)}@site{rng.randint(1, 99)}.example.com",
        lambda: f"call +{rng.randint(1, 99)} ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}",
        lambda: f"card {card(rng)}",
        lambda: f"order {card(rng, False)}",
        lambda: "host " + ".".join(str(rng.randint(1, 255)) for _ in range(4)),
    ]
    return [(i, f"{say()} {rng.choice(made)()} {say()} {rng.choice(made)()}") for i in range(3000)]


def test_values_that_no_pattern_knows(spark, rows):
    """Addresses spelt out and card numbers next to other numbers are found, order numbers and prose are not."""
    model = learn_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    rng = random.Random(7)
    hidden = [(f"The river ran. mail {n} at site{k} dot example dot com over hills", f"{n} at site{k} dot example dot com") for k in range(40) for n in ("ana", "dee")]
    hidden += [(f"ran in card {c} {card(rng, False)} over the hills", c) for c in (card(rng) for _ in range(40))]
    clean = [f"Then order {card(rng, False)} ran at noon.Then over the hills in 1987" for _ in range(80)]
    texts = [t for t, _ in hidden] + clean
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (1, "")], "doc_id long, text string")
    found = [[texts[r[0]][s["start"] : s["end"]] for s in r["spans"]] for r in find_personal_data(docs, model).where("doc_id >= 0 or doc_id is null").collect() if r["spans"]]
    wanted = {value for _, value in hidden}
    got = [value for spans in found for value in spans]
    assert len(wanted & set(got)) >= 0.9 * len(wanted)
    assert len(set(got) - wanted) <= 0.05 * len(texts)


def test_small_and_empty_tables(spark):
    schema = "doc_id long, text string, spans string"
    empty = spark.createDataFrame([], schema)
    assert find_personal_data(empty, learn_personal_data(empty)).count() == 0
    one = spark.createDataFrame([(1, "ä a@b.c", "x"), (1, "ä a@b.c", "x"), (None, None, None)], schema)
    got = [[tuple(s) for s in r["spans"]] for r in find_personal_data(one, learn_personal_data(one)).collect()]
    assert got == [[("email", 2, 7, True)]] * 2 + [[]]


def test_trees_learn_a_joint_condition():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 4))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.3)).astype(float)
    trees = fit_trees(x[:3000], y[:3000])
    right = (trees.margin(x[3000:]) > 0) == (y[3000:] == 1)
    assert right.mean() > 0.97
    fresh = rng.random((4000, 4))
    taken = fresh[trees.margin(fresh) >= least_margin(trees.margin(x[3000:]), y[3000:], 0.9)]
    assert len(taken) > 300 and ((taken[:, 0] > 0.5) & (taken[:, 2] < 0.3)).mean() >= 0.85
    assert least_margin(np.zeros(3), np.ones(3), 0.9) == float("inf")


def test_every_document_is_learned_from(spark, monkeypatch):
    """All examples of 12,000 made-up texts reach the trees and the thresholds."""
    learned = []
    monkeypatch.setattr(personal_data, "fit_trees", lambda x, y, times: learned.append(times.sum()) or fit_trees(x, y, times=times))
    monkeypatch.setattr(personal_data, "least_margin", lambda m, y, p, times: learned.append(times.sum()) or least_margin(m, y, p, times))
    learn_personal_data(spark.range(12_000).selectExpr("id AS doc_id", "'mail ana@site.example.com today' AS text"))
    # Each text holds the address itself, its three other spellings and nothing else.
    assert sum(learned) == 4 * 12_000


def test_repeated_rows_count_as_often():
    rng = np.random.default_rng(4)
    x, times = rng.integers(0, 9, (500, 3)).astype(float), rng.integers(1, 5, 500)
    y = (x[:, 0] + x[:, 1] > rng.integers(5, 11, 500)).astype(float)
    counted = fit_trees(x, y, trees=3, times=times.astype(float)).margin(x)
    assert np.isfinite(counted).all()
    every = least_margin(np.repeat(counted, times), np.repeat(y, times), 0.8)
    assert least_margin(counted, y, 0.8, times.astype(float)) == every
