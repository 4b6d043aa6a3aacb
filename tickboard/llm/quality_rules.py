"""A quality classifier made of a few readable rules over text statistics.

Small decision trees are grown on a bounded sample of labelled rows. Every path from a root is a
rule: a conjunction of thresholds. A logistic regression with an L1 penalty gives most rules no
weight, and the rest become one Spark column expression that scores any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.arrays import WHITE_SPACE, slices, texts_of, word_table, words_of
from tickboard.llm.common import read_documents
from tickboard.sources.tables import table_path

STATISTICS = [
    "words",
    "word_bytes",
    "upper_share",
    "digit_share",
    "mark_share",
    "symbol_share",
    "bar_share",
    "same_as_last",
    "distinct_share",
    "line_words",
]

#: Labelled rows that a model learns from at most.
SAMPLE = 20_000


def _class(*codes) -> np.ndarray:
    table = np.zeros(256, dtype=np.float32)
    table[list(codes)] = 1
    return table


_UPPER, _LOWER, _DIGIT = _class(*range(0x41, 0x5B)), _class(*range(0x61, 0x7B)), _class(*range(0x30, 0x3A))
_MARK, _SYMBOL, _BAR, _LINE = _class(*b"!?.,;:"), _class(*b"#*$%&<>@^~="), _class(*b"|"), _class(0x0A)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds the columns of STATISTICS, computed over the whole text, to every row; null is empty."""
    table = word_table(WHITE_SPACE)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            texts = texts_of(batch.column("text"))
            words = words_of(texts, table)
            n = np.diff(words.bounds)
            some = np.maximum(n, 1)

            def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
                sums = np.append(0.0, np.cumsum(values, dtype=np.float64))
                return sums[bounds[1:]] - sums[bounds[:-1]]

            size = per_text(words.ends - words.starts, words.bounds)
            of = {k: per_text(t[texts.data], texts.bounds) for k, t in (("upper", _UPPER), ("lower", _LOWER), ("digit", _DIGIT), ("mark", _MARK), ("symbol", _SYMBOL), ("bar", _BAR), ("line", _LINE))}
            same = np.zeros(len(words.hashes))
            same[1:] = words.hashes[1:] == words.hashes[:-1]
            same[words.bounds[:-1][n > 0]] = 0
            row = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((words.hashes, row))
            new = np.ones(len(order))
            new[1:] = (words.hashes[order[1:]] != words.hashes[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
            values = [
                n,
                size / some,
                of["upper"] / np.maximum(of["upper"] + of["lower"], 1),
                of["digit"] / np.maximum(size, 1),
                of["mark"] / some,
                of["symbol"] / some,
                of["bar"] / some,
                per_text(same, words.bounds) / some,
                np.where(n > 0, per_text(new, words.bounds) / some, 1),
                n / (of["line"] + 1),
            ]
            columns = [batch.column(c) for c in kept]
            yield pa.record_batch([*columns, *(pa.array(v.astype(np.float64)) for v in values)], names=[*kept, *STATISTICS])

    kept = [c for c in docs.columns if c not in STATISTICS]
    schema = docs.select(*kept).schema
    for name in STATISTICS:
        schema = schema.add(name, "double")
    return docs.select(*kept).mapInArrow(run, schema)


Rule = tuple[tuple[int, bool, float], ...]


def _holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, [(x[:, i] > cut) == above for i, above, cut in rule])


def _grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, path: Rule, depth: int, out: set[Rule]) -> None:
    """Splits where the labels differ most, on half of the statistics, and notes every path."""
    if path:
        out.add(path)
    if depth == 0 or len(y) < 20 or y.min() == y.max():
        return
    best = None
    for i in rng.choice(x.shape[1], (x.shape[1] + 1) // 2, replace=False):
        for cut in np.unique(np.quantile(x[:, i], np.linspace(0.03, 0.97, 24))):
            above = x[:, i] > cut
            k = int(above.sum())
            if 5 <= k <= len(y) - 5:
                a, b = y[above].mean(), y[~above].mean()
                loss = k * a * (1 - a) + (len(y) - k) * b * (1 - b)
                if best is None or loss < best[0]:
                    best = loss, int(i), float(np.round(cut, 4))
    if best:
        _, i, cut = best
        above = x[:, i] > cut
        for side in (True, False):
            part = above == side
            _grow(x[part], y[part], rng, (*path, (i, side, cut)), depth - 1, out)


@dataclass(frozen=True)
class RuleModel:
    """Log-odds `base` plus the weight of each rule that holds."""

    base: float
    rules: list[tuple[Rule, float]]

    def score(self) -> Column:
        """The probability of label 1 as an expression over the columns of STATISTICS."""
        total = F.lit(self.base)
        for rule, weight in self.rules:
            held = [(F.col(STATISTICS[i]) > cut) if above else (F.col(STATISTICS[i]) <= cut) for i, above, cut in rule]
            total = total + F.when(reduce(Column.__and__, held), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 24, depth: int = 3, penalty: float = 2e-3) -> RuleModel:
    """Grows trees on random halves of the rows and keeps the rules that the penalty leaves."""
    share = (y.sum() + 1) / (len(y) + 2)
    if len(y) == 0 or y.min() == y.max():
        return RuleModel(float(np.log(share / (1 - share))), [])
    rng, found = np.random.default_rng(7), set()
    for _ in range(trees):
        rows = rng.choice(len(y), max(len(y) // 2, 1), replace=False)
        _grow(x[rows], y[rows], rng, (), depth, found)
    if not found:
        return RuleModel(float(np.log(share / (1 - share))), [])
    rules = sorted(found)
    held = np.array([_holds(r, x) for r in rules], dtype=np.float64).T
    _, one = np.unique(held, axis=1, return_index=True)
    rules, held = [rules[i] for i in one], held[:, one]
    centre = held.mean(axis=0)
    z = held - centre
    step = 4 / max(np.linalg.norm(z.T @ z, 2) / len(y), 1e-9)
    w, ahead, base, t = np.zeros(len(rules)), np.zeros(len(rules)), np.log(share / (1 - share)), 1.0
    for _ in range(600):
        error = 1 / (1 + np.exp(-(z @ ahead + base))) - y
        base -= 4 * error.mean()
        new = ahead - step * (z.T @ error) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + (t - 1) / after * (new - w), new, after
    return RuleModel(float(base - centre @ w), [(r, float(v)) for r, v in zip(rules, w) if abs(v) > 1e-6])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> RuleModel:
    """Fits a model on at most `sample` labelled rows, chosen by a hash of their id.

    Rows without a label, or with other labels than 0 and 1, teach nothing; with one label only,
    every document gets the same score.
    """
    rows = labels.where("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    known = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).drop("text").toPandas()
    known = known.sort_values(["doc_id", *STATISTICS])
    return fit_rules(known[STATISTICS].to_numpy(), known["quality"].to_numpy(dtype=np.float64))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score from 0 to 1 for every document; a fifth of them is never learned from."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(table_path(folder, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_quality(docs, labels.where(~held_out))
    scored = text_statistics(docs.select("doc_id", "text")).select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
