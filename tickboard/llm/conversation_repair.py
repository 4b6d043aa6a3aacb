"""Repairs the structure of conversations at the least cost and says what was wrong.

A sound conversation is empty, or one optional system turn followed by pairs of a user turn and an
assistant turn. Every turn becomes one symbol that holds its role and its fault, so a conversation
becomes a short signature. Signatures with equal ends share the nodes of one automaton: node by node
from the end, the least cost to go and the best next edit are worked out once for every state of
the grammar, for all conversations together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickboard.llm.common import settle

BLANKS = " \t\n\x0b\x0c\r"
KEEP_COST, INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 0, 2, 2, 3, 1

#: States of the grammar: what has been written so far ends here.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state after each role's initial; other initials fit nowhere.
_AFTER = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The role that an inserted or re-roled turn gets in each state, and the state after it.
_WANTED = ["user", "user", "assistant", "user"]
_NEXT = [USER, USER, ASSISTANT, USER]
#: A turn that has to go, whatever its role.
_FAULTY = "x"

#: Turns of a signature that are put together at a time, and groups that equal signatures are dealt into.
PIECE, GROUPS = 4096, 64

Node = tuple[tuple[int, ...], tuple[str, ...]]


def mark_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation (from 1), its fault and its symbol.

    Turns are taken by `turn`, nulls first, then by role and text. A null role or text counts as one
    space. Equal rows are duplicates of each other. A null conv_id is a conversation like any other.
    """
    solid = F.rtrim(F.col("text"), F.lit(BLANKS))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial, before = F.left("role", F.lit(1)), F.lag(F.left("role", F.lit(1))).over(ordered)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    return (
        turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
        .select(
            "*",
            F.row_number().over(ordered).alias("place"),
            (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
            (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(ordered))).alias("new_turn"),
        )
        .withColumn(
            "fault",
            F.when(solid == "", "blank").when(seen, "duplicate").when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "truncated"),
        )
        .withColumn(
            "symbol",
            F.when(F.col("fault").isin("blank", "duplicate"), _FAULTY)
            .when(F.col("fault") == "truncated", F.upper(F.when(initial.isin("s", "u", "a"), initial).otherwise("o")))
            .otherwise(F.when(initial.isin("s", "u", "a"), initial).otherwise("o")),
        )
    )


def signatures(marked: DataFrame) -> DataFrame:
    """One row per conversation: its faults in numbers, and its symbols in order as `signature`."""
    sums = ["new_turns", "blank", "duplicate", "truncated", "illegal"]
    ones = {"new_turns": F.col("new_turn"), "illegal": F.col("illegal")} | {k: F.col("fault") == k for k in sums[1:4]}
    pieces = marked.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        *(F.count_if(ones[k]).alias(k) for k in sums),
        F.expr("listagg(symbol) within group (order by place)").alias("signature"),
    )
    gaps = F.max("high") - F.min("low") + 1 - F.sum("new_turns")
    return pieces.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *(F.sum(k).alias(k) for k in sums[1:]),
        F.expr("listagg(signature) within group (order by piece)").alias("signature"),
    )


def _settled(costs: list[int], letters: list[str]) -> Node:
    """Adds the edit that inserts a turn, which stays at the node and moves on in the grammar."""
    for _ in range(2):
        for state in range(4):
            cost = INSERT_COST + costs[_NEXT[state]]
            if (cost, "I") < (costs[state], letters[state]):
                costs[state], letters[state] = cost, "I"
    return tuple(costs), tuple(letters)


#: The node after the last turn: nothing more to do where a conversation may end.
_END = _settled([0, 99, 99, 0], ["", "~", "~", ""])


def _node(symbol: str, after: Node) -> Node:
    """Costs to go and best edits of a node, from the one that follows it."""
    costs, letters = [], []
    extra = TRUNCATED_COST if symbol.isupper() else 0
    for state in range(4):
        options = [(DELETE_COST + after[0][state], "D")]
        if symbol != _FAULTY:
            options.append((REROLE_COST + extra + after[0][_NEXT[state]], "R"))
            if symbol.lower() in _AFTER[state]:
                options.append((KEEP_COST + extra + after[0][_AFTER[state][symbol.lower()]], "K"))
        cost, letter = min(options)
        costs.append(cost)
        letters.append(letter)
    return _settled(costs, letters)


def _edits(signature: str, nodes: list[Node]) -> tuple[str, list[dict]]:
    """The best edits from the first turn on, and the turns they leave: place (null: new) and role (null: as it was)."""
    state, at, audit, turns = EMPTY, len(signature), [], []
    while letter := nodes[at][1][state]:
        audit.append(letter)
        place = len(signature) - at + 1
        if letter == "K":
            turns.append({"place": place, "role": None})
            state = _AFTER[state][signature[place - 1].lower()]
        elif letter != "D":
            turns.append({"place": place if letter == "R" else None, "role": _WANTED[state]})
            state = _NEXT[state]
        at -= letter != "I"
    return "".join(audit), turns


_PLAN = pa.schema(
    {
        "signature": pa.string(),
        "cost": pa.int64(),
        "audit": pa.string(),
        "turns": pa.list_(pa.struct({"place": pa.int32(), "role": pa.string()}.items())),
    }.items()
)


def plan_repairs(found: DataFrame) -> DataFrame:
    """The cheapest edits of every different `signature`: cost, audit and the turns that result.

    The audit spells the edits in order: K keep, R give the wanted role, D delete, I insert. Of
    equally cheap ones the first in the alphabet is taken. Signatures are sorted from their ends, so
    those that share an end follow each other and its nodes are worked out once.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, last = [_END], ""
        for batch in batches:
            rows = []
            for end in batch.column("ending").to_pylist():
                shared = 0
                for a, b in zip(last, end):
                    if a != b:
                        break
                    shared += 1
                del nodes[shared + 1 :]
                for symbol in end[shared:]:
                    nodes.append(_node(symbol, nodes[-1]))
                last, signature = end, end[::-1]
                audit, turns = _edits(signature, nodes)
                rows.append({"signature": signature, "cost": nodes[-1][0][EMPTY], "audit": audit, "turns": turns})
            yield pa.RecordBatch.from_pylist(rows, schema=_PLAN)

    endings = found.select(F.reverse("signature").alias("ending")).distinct()
    ordered = endings.repartitionByRange("ending").sortWithinPartitions("ending")
    return ordered.mapInArrow(walk, "signature string, cost long, audit string, turns array<struct<place: int, role: string>>")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the turns of all repaired conversations.

    The report holds conv_id, gaps (turn numbers left out), the numbers of blank, duplicate and
    truncated turns and of illegal successions of roles, and the cost and audit of the repair. The
    repaired turns are conv_id, step (from 0), role and text. Needs the columns conv_id, turn, role
    and text; others are ignored. An empty table gives two empty ones. See `mark_turns` for nulls.
    """
    marked = settle(mark_turns(turns), "marked-turns")
    found = settle(signatures(marked).withColumn("part", F.abs(F.hash("conv_id") % GROUPS)), "conversation-signatures")
    # A very common signature is answered once for each group of conversations that has it.
    parts = found.select("signature", "part").distinct()
    plans = parts.join(plan_repairs(found), "signature")
    done = settle(found.join(plans, ["signature", "part"]).drop("signature", "part"), "conversation-repairs")
    steps = done.select("conv_id", F.posexplode("turns").alias("step", "edit")).select("conv_id", "step", "edit.*").alias("s")
    texts = marked.select("conv_id", "place", "role", "text").alias("m")
    same = F.col("s.conv_id").eqNullSafe(F.col("m.conv_id")) & (F.col("s.place") == F.col("m.place"))
    repaired = steps.join(texts, same, "left").select(
        "s.conv_id", "s.step", F.coalesce("s.role", "m.role").alias("role"), F.coalesce("m.text", F.lit("")).alias("text")
    )
    return done.drop("turns"), repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's `role:text` lines by step, read in order and never held whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for conv, step, line in zip(*(c.to_pylist() for c in batch.columns)):
                if step == 0:
                    if digest:
                        ids.append(now)
                        digests.append(digest.hexdigest())
                    now, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.record_batch([pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.string())], names=["conv_id", "sha256"])
        if digest:
            yield pa.record_batch([pa.array([now], batch.schema.field(0).type), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    lines = turns.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(run, f"conv_id {kind}, sha256 string")


def conversation_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The report of `repair_conversations` for every different conv_id of `ids`, with a digest of its repaired text.

    A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    report, repaired = repair_conversations(turns)
    digests = conversation_digests(repaired)
    of = lambda name: F.col("i.conv_id").eqNullSafe(F.col(f"{name}.conv_id"))
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        ids.select("conv_id").distinct().alias("i")
        .join(report.alias("r"), of("r"), "left")
        .join(digests.alias("d"), of("d"), "left")
        .select(
            "i.conv_id",
            *(F.coalesce(f"r.{c}", F.lit(0)).cast("long").alias(c) for c in numbers),
            F.coalesce("r.audit", F.lit("")).alias("audit"),
            F.coalesce("d.sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"),
        )
    )
