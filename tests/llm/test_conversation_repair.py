"""Conversation repair against a search through all edits. All turns are made up for the test."""

import hashlib
import random

import regex
from pyspark.sql import functions as F

from tickboard.llm.conversation_repair import conversation_report, plan_repairs, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place long, signature string"
WORD = regex.compile(r"[^\x20\x09-\x0D]")


def best_edits(turns):
    """(cost, audit, repaired turns) of the cheapest edits; turns are (role, text, fault)."""

    def search(i, left, roles, audit, out):
        if not regex.fullmatch("(s?(ua)+)?", roles, partial=True):
            return
        if i == len(turns) and regex.fullmatch("(s?(ua)+)?", roles):
            yield audit, out
        for role in ("user", "assistant") if left >= 2 else ():
            yield from search(i, left - 2, roles + role[0], audit + "I", [*out, (role, "")])
        if i < len(turns):
            role, text, fault = turns[i]
            if left >= 3:
                yield from search(i + 1, left - 3, roles, audit + "D", out)
            extra = fault == "truncated"
            if fault not in ("blank", "duplicate"):
                if left >= extra:
                    yield from search(i + 1, left - extra, roles + (role[:1] or "?"), audit + "K", [*out, (role, text)])
                for new in ("user", "assistant") if left >= 2 + extra else ():
                    yield from search(i + 1, left - 2 - extra, roles + new[0], audit + "R", [*out, (new, text)])

    cost = 0
    while not (found := list(search(0, cost, "", "", []))):
        cost += 1
    return cost, *min(found, key=lambda x: x[0])


def expected(turns):
    """The report of one conversation, from its (turn, role, text)."""
    turns = [(n, r if r is not None else " ", t if t is not None else " ") for n, r, t in turns]
    turns.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    marked, seen = [], set()
    for _, role, text in turns:
        solid = WORD.findall(text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role, text, fault))
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [sum(f == k for _, _, f in marked) for k in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    cost, audit, repaired = best_edits(marked)
    text = "\n".join(f"{r}:{t}" for r, t in repaired)
    return gaps, *faults, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def made_up_turns():
    rng = random.Random(4)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    said = ["Yes.", "No!", "So\n", "And then", "", " \t", None, "Why? ", "Ça va…"]
    rows = []
    for conv in [None, *range(60)]:
        for k in range(rng.randint(1, 5)):
            turn = None if rng.random() < 0.1 else k + rng.randint(0, 1)
            rows.append((conv, turn, rng.choice(roles), rng.choice(said)))
    return rows


def test_reports_match_a_full_search(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(999,)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in conversation_report(turns, ids).collect()}
    by = {999: []}
    for conv, *turn in rows:
        by.setdefault(conv, []).append(turn)
    assert got == {conv: expected(own) for conv, own in by.items()}


def test_long_and_common_conversations(spark):
    """Many equal conversations, and one longer than a piece of a signature."""
    pair = [("user", "Why?"), ("assistant", "So.")]
    rows = [(i, k, *pair[k % 2]) for i in range(300) for k in range(2)]
    rows += [(1000, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(9000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, repaired = repair_conversations(turns)
    assert {r["audit"] for r in report.where("conv_id < 1000").collect()} == {"KK"}
    assert report.where("conv_id = 1000").first()["audit"] == "K" * 9000
    assert repaired.count() == len(rows)


def test_empty_tables_and_signatures(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_report(empty, empty).count() == 0
    found = spark.createDataFrame([("sa",), ("a",), ("xx",), ("UA",)], "signature string")
    got = {r["signature"]: (r["cost"], r["audit"]) for r in plan_repairs(found).select("signature", "cost", "audit").collect()}
    assert got == {"sa": (2, "KIK"), "a": (2, "IK"), "xx": (6, "DD"), "UA": (2, "KK")}
    assert plan_repairs(found.where(F.lit(False))).count() == 0
