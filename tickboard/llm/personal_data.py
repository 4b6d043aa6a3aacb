"""Finds personal data in texts: mail addresses, network addresses, card numbers and phone numbers.

Patterns find values of known form. Generators that miss little propose further spans, which may
overlap: other spellings of mail addresses, and every group of neighbouring numbers. Boosted trees
judge each by its form and its surroundings. They learn from what the patterns find in all
documents, also written in other common ways; Spark counts examples that look the same. Spans whose score passes the threshold of their kind
are taken, the surest first; the thresholds are calibrated on documents kept out of the training.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.arrays import slices
from tickboard.llm.boosting import BoostedTrees, fit_trees, least_margin
from tickboard.llm.common import read_documents

KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE = range(4)

#: The share of taken spans that should be right.
PRECISION = 0.9

_LOCAL, _HOST = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_MAIL_HERE = re.compile(f"{_LOCAL}+@{_HOST}")
#: The same, only from where its first part begins: linear in the text.
_MAIL = re.compile(f"(?<!{_LOCAL}){_LOCAL}+@{_HOST}")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_SPELT_MAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]+(?:\x20?@\x20?|\x20?[\[(]at[\])]\x20?|\x20at\x20)[\w-]+(?:(?:\.|\x20?[\[(]dot[\])]\x20?|\x20dot\x20)[\w-]+)+"
)
_NUMBERS = re.compile(r"[0-9](?:[0-9]|[\x20().-]{1,3}(?=[0-9]))*")
_DIGITS = re.compile("[0-9]+")
#: Words before a value that often name it, and words before other numbers.
_NAMING = re.compile(r"(?i)mail|phone|tel|call|fax|mobil|card|visa|account|address|host|server|contact|write")
_COUNTING = re.compile(r"(?i)version|release|page|chapter|section|isbn|order|total|price|since|year")

Span = tuple[int, int, int]

#: Examples to learn from, each with how often it occurs.
_EXAMPLES = {"kept_out": pa.bool_(), "kind": pa.int32(), "correct": pa.bool_(), "x": pa.list_(pa.int32()), "times": pa.int64()}


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _is_octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of everything of known form, in characters."""
    found = []
    if "@" in text:
        end = 0
        while m := _MAIL_HERE.match(text, end) or _MAIL.search(text, end):
            end = m.end()
            found.append((m.start(), EMAIL, end))
    found += [(m.start(), IP, m.end()) for m in _ADDRESS.finditer(text) if all(map(_is_octet, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), CARD, m.end()))
    if "+" in text:
        found += [(m.start(), PHONE, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15]
    return sorted(found)


def proposed_spans(text: str) -> Iterator[Span]:
    """Everything that might be personal data, as overlapping (start, kind, end)."""
    for m in _SPELT_MAIL.finditer(text) if "@" in text or "at" in text else ():
        yield m.start(), EMAIL, m.end()
    for chain in _NUMBERS.finditer(text):
        if chain.end() - chain.start() < 7:
            continue
        groups = [m.span() for m in _DIGITS.finditer(text, *chain.span())]
        for i, (start, _) in enumerate(groups):
            digits = 0
            for j, (a, end) in enumerate(groups[i : i + 6]):
                digits += end - a
                if digits > 19:
                    break
                if j == 3 and text.count(".", start, end) == 3 and end - start == digits + 3:
                    yield start, IP, end
                if digits >= 12:
                    yield start, CARD, end
                if 7 <= digits <= 15:
                    yield start - (start > 0 and text[start - 1] == "+"), PHONE, end


def _adds_up(own: str, kind: int) -> bool:
    """Whether a card number passes its check sum, and an address has parts of at most 255."""
    return kind in (EMAIL, PHONE) or (_passes_luhn("".join(_DIGITS.findall(own))) if kind == CARD else all(map(_is_octet, own.split("."))))


def _features(text: str, span: Span) -> list[float]:
    """The form of a span and of its surroundings, in coarse steps, so that many spans have the same."""
    start, kind, end = span
    own, before, after = text[start:end], text[max(start - 24, 0) : start], text[end : end + 3]
    groups = [len(g) for g in _DIGITS.findall(own)] or [0]
    marks = [own.count(c) for c in ".- (@"]
    last, first = before[-1:], after[:1]
    return [
        *(kind == k for k in range(4)),
        min(len(own), 40) // 2, sum(groups), len(groups), max(groups), min(groups), groups[0], groups[-1],
        _adds_up(own, kind), *marks, own[0] == "+", "dot" in own, "(at)" in own or "[at]" in own,
        bool(_DIGITS.search(before[-2:])), bool(_DIGITS.search(after)),
        last.isalnum(), last in "\"'=/#_", first.isalnum(), first in "\"'=/#_",
        bool(_NAMING.search(before)), bool(_COUNTING.search(before)),
        sum(c.isalpha() for c in before) // 6,
    ]


def _other_spellings(own: str, kind: int) -> list[str]:
    """The same value as people also write it."""
    if kind == EMAIL:
        return [own.replace("@", a).replace(".", b) for a, b in ((" at ", " dot "), ("(at)", "."), (" [at] ", " [dot] "))]
    digits = "".join(_DIGITS.findall(own))
    if kind == CARD:
        return [mark.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for mark in ".- "]
    return [own[1:], own.replace(" ", ".").replace("(", "").replace(")", "")] if kind == PHONE else []


@dataclass(frozen=True)
class PersonalDataModel:
    """Trees that score a span, and the least score of each kind that is taken."""

    trees: BoostedTrees
    thresholds: np.ndarray

    def more_spans(self, text: str, known: list[Span]) -> list[Span]:
        """Proposed spans that pass and touch neither a known span nor a surer one."""
        if not np.isfinite(self.thresholds).any():
            return []
        spans = list(proposed_spans(text))
        if not spans:
            return []
        scores = self.trees.margin(np.array([_features(text, s) for s in spans], dtype=np.float64))
        passed = np.flatnonzero(scores >= self.thresholds[[s[1] for s in spans]]).tolist()
        taken, new = bytearray(len(text)), []
        for start, _, end in known:
            taken[start:end] = b"x" * (end - start)
        for i in sorted(passed, key=lambda i: (-scores[i], spans[i][0] - spans[i][2], spans[i])):
            start, kind, end = spans[i]
            if not any(taken[start:end]):
                taken[start:end] = b"x" * (end - start)
                new.append(spans[i])
        return new


def learn_personal_data(docs: DataFrame, precision: float = PRECISION) -> PersonalDataModel:
    """Learns from the proposed spans of all documents, a third of which only calibrate the thresholds.

    What a pattern finds is right, and so are its other spellings in the same place, and the value
    next to another number. Other proposals are wrong, also numbers that fail their check. Left open are values that a pattern
    would find on their own but missed next to other numbers. A kind that the patterns hardly find
    gets nothing beyond them.
    """

    def examples(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            seen: Counter[tuple] = Counter()
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                known = pattern_spans(text)

                def add(text: str, span: Span, right: bool) -> None:
                    seen[doc % 3 == 0, span[1], right, tuple(map(int, _features(text, span)))] += 1

                for start, kind, end in known:
                    add(text, (start, kind, end), True)
                    own, before, after = text[start:end], text[max(start - 24, 0) : start], text[end : end + 24]
                    number = "".join(_DIGITS.findall(own))[::-1]
                    made = [(before, other, after) for other in _other_spellings(own, kind)]
                    if kind != EMAIL:
                        made += [(before, own, f" {number}{after}"), (f"{before}{number} ", own, after)]
                    for before, own, after in made:
                        add(before + own + after, (len(before), kind, len(before) + len(own)), True)
                inside = bytearray(len(text))
                for start, _, end in known:
                    inside[start:end] = b"x" * (end - start)
                for start, kind, end in set(proposed_spans(text)) - set(known):
                    if any(inside[start:end]) or (0, kind, end - start) not in pattern_spans(text[start:end]):
                        add(text, (start, kind, end), False)
            rows = [(*example, n) for example, n in seen.items()]
            columns = zip(*rows) if rows else [[]] * len(_EXAMPLES)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _EXAMPLES.values())], names=list(_EXAMPLES))

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    found = texts.mapInArrow(examples, "kept_out boolean, kind int, correct boolean, x array<int>, times long")
    keys = ["kept_out", "kind", "correct", "x"]
    rows = found.groupBy(*keys).agg(F.sum("times").alias("times")).orderBy(*keys).toPandas()
    x = np.array(rows["x"].tolist(), dtype=np.float64) if len(rows) else np.zeros((0, 1))
    y, times = (rows[c].to_numpy(dtype=np.float64) for c in ("correct", "times"))
    kind, kept_out = rows["kind"].to_numpy(), rows["kept_out"].to_numpy(dtype=bool)
    trees = fit_trees(x[~kept_out], y[~kept_out], times=times[~kept_out])
    margins = trees.margin(x)
    of = [kept_out & (kind == k) for k in range(4)]
    return PersonalDataModel(trees, np.array([least_margin(margins[k], y[k], precision, times[k]) for k in of]))


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Per document: doc_id and spans (kind, start, end, known) in characters, by start and kind.

    `known` tells patterns' finds from learned ones. Null texts have none; repeated rows are each
    scanned, other columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "known": pa.bool_()}.items())

    def scan(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            found = []
            for text in batch.column("text").to_pylist():
                known = pattern_spans(text or "")
                spans = [(*s, True) for s in known] + [(*s, False) for s in shared.value.more_spans(text or "", known)]
                found.append([{"kind": KINDS[k], "start": a, "end": b, "known": old} for a, k, b, old in sorted(spans)])
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(span))], names=["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: long, end: long, known: boolean>>")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All personal data found in every document."""
    docs = read_documents(spark, folder)
    found = find_personal_data(docs, learn_personal_data(docs))
    known = F.filter("spans", lambda s: s["known"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(joined(known), 256).alias("base_sha256"), joined("spans").alias("spans"))
