"""Finds stretches of text in which a few words repeat over and over.

A run is a longest stretch of words with a period: words that far apart are equal. Every run with
two periods or more has a Lyndon root, which is the longest Lyndon word at its place under one of
two orders of the words. Suffix trees of the words and of their reversal give the common extension
of any two places in constant time, so each such root is extended both ways to its run.

A run of at least `least` words and `times` periods repeats some window of words within its text.
Only stretches covered by such windows can hold runs, so only they go into the trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.llm.arrays import WHITE_SPACE, mix, runs_hash, slices, texts_of, whole_windows, word_table, words_of

_TABLE = word_table(WHITE_SPACE)


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of small numbers, ended by a mark below all of them.

    `ranks(up)` orders all suffixes by one walk around the tree, with the numbers in rising or
    falling order and the end first in both. The walk also notes the shallowest node between
    neighbouring leaves, which makes the lowest common ancestor of any two leaves a range minimum.
    """

    def __init__(self, values: np.ndarray):
        text = [*(values + 1).tolist(), 0]
        self.n = n = len(text)
        size = max(text) + 1
        edges: dict[int, int] = {}
        start, stop, link, parent = [0], [0], [0], [0]
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            last = 0
            while waiting:
                if not length:
                    edge = i
                key = node * size + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    start.append(i), stop.append(n), link.append(0), parent.append(node)
                    link[last] = node
                    last = 0
                else:
                    begin = start[child]
                    span = stop[child] - begin
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    if text[begin + length] == symbol:
                        length += 1
                        link[last] = node
                        break
                    inner = edges[key] = len(start)
                    start.append(begin), stop.append(begin + length), link.append(0), parent.append(node)
                    start[child] = begin + length
                    parent[child] = inner
                    edges[inner * size + text[begin + length]] = child
                    edges[inner * size + symbol] = inner + 1
                    start.append(i), stop.append(n), link.append(0), parent.append(inner)
                    link[last] = inner
                    last = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        del edges, link
        self.start, self.parent = np.array(start), np.array(parent)
        self.size = np.array(stop) - self.start
        self.first = np.array(text)[self.start]

    def ranks(self, up: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each suffix, and by rank how much each suffix shares with the one before."""
        first = self.first if up else np.where(self.first > 0, -self.first, self.first.min() - self.first.max() - 1)
        order = np.lexsort((-first, self.parent))
        order = order[order > 0]
        bounds = np.searchsorted(self.parent[order], np.arange(len(self.parent) + 1)).tolist()
        sizes, children = self.size.tolist(), order.tolist()
        suffixes, shared, low = [], [], 0
        stack = [(0, 0, 0)]
        while stack:
            node, above, turn = stack.pop()
            if turn >= 0:
                low = turn
            depth = above + sizes[node]
            a, b = bounds[node], bounds[node + 1]
            if a == b:
                suffixes.append(self.n - depth)
                shared.append(low)
            else:
                stack += [(child, depth, depth) for child in children[a : b - 1]]
                stack.append((children[b - 1], depth, -1))
        ranks = np.empty(self.n, dtype=np.int64)
        ranks[suffixes] = np.arange(self.n)
        return ranks, np.array(shared, dtype=np.int32)


class CommonExtensions:
    """How far the suffixes at two places agree, for many pairs at once."""

    def __init__(self, ranks: np.ndarray, shared: np.ndarray):
        self.ranks, self.levels = ranks, [shared]
        while 2 ** len(self.levels) <= len(shared):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common length from each place in a and the different one in b."""
        a, b = self.ranks[a], self.ranks[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.zeros(len(a), dtype=np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            table = self.levels[k]
            out[at] = np.minimum(table[low[at]], table[high[at] - 2**k])
        return out


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each suffix the next one that is smaller; the Lyndon word at its place ends there."""
    values, found = ranks.tolist(), [0] * len(ranks)
    stack: list[int] = []
    for i in range(len(values) - 1, -1, -1):
        value = values[i]
        while stack and values[stack[-1]] > value:
            stack.pop()
        found[i] = stack[-1] if stack else len(values)
        stack.append(i)
    return np.array(found, dtype=np.int64)


def runs_of(values: np.ndarray, least: int, times: int) -> np.ndarray:
    """All (start, length, period) of runs of at least `least` values and `times` periods."""
    n = len(values)
    if n < least:
        return np.zeros((0, 3), dtype=np.int64)
    tree = SuffixTree(values)
    ranks, shared = tree.ranks()
    place = np.arange(n)
    starts = np.concatenate([place, place])
    ends = np.concatenate([_next_smaller(r)[:n] for r in (ranks, tree.ranks(up=False)[0])])
    after = CommonExtensions(ranks, shared).of(starts, ends)
    del tree
    before = CommonExtensions(*SuffixTree(values[::-1]).ranks()).of(n - starts, n - ends)
    period, length = ends - starts, ends - starts + before + after
    good = (length >= least) & (length >= times * period)
    return np.unique(np.stack([starts - before, length, period], axis=1)[good], axis=0)


def _repeating_words(hashes: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window of words that stands twice or more in the same text."""
    grams = runs_hash(hashes, window)
    at = np.flatnonzero(whole_windows(bounds, window, len(grams)))
    text = np.searchsorted(bounds, at, side="right").astype(np.uint64)
    keys = mix(grams[at] + text * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    edges[at[twice]] += 1
    edges[at[twice] + window] -= 1
    return np.cumsum(edges[:-1]) > 0


def find_runs_in(hashes: np.ndarray, bounds: np.ndarray, least: int, times: int) -> np.ndarray:
    """All (start, length, period) of runs within the texts that `bounds` sets apart, in order."""
    repeating = np.flatnonzero(_repeating_words(hashes, bounds, least - least // times))
    if not len(repeating):
        return np.zeros((0, 3), dtype=np.int64)
    # All stretches share one pair of trees. A number of its own after each keeps them apart.
    cut = np.diff(repeating) > 1
    text = np.searchsorted(bounds, repeating, side="right")
    cut |= np.diff(text) > 0
    numbers = np.unique(hashes[repeating], return_inverse=True)[1].astype(np.int64)
    gaps = np.flatnonzero(cut) + 1
    values = np.insert(numbers, gaps, numbers.max() + 1 + np.arange(len(gaps)))
    places = np.insert(repeating, gaps, -1)
    runs = runs_of(values, least, times)
    runs[:, 0] = places[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_periodic_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """Every text's runs of at least `least` words and `times` periods, and the text without the repeats.

    Returns doc_id, runs (start, length and smallest period in words, by start and period) and
    collapsed_text: the words that no run holds after its first period, joined by one space. Words
    are runs of anything but ASCII white space. Null and empty texts have no runs and an empty
    collapsed text. Repeated rows are each answered, other columns ignored. Texts are read whole;
    a task needs about 1 KB for every repeating word of its longest text.
    """
    kind = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}.items()))

    def find(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            words = words_of(texts_of(batch.column("text")), _TABLE)
            runs = find_runs_in(words.hashes, words.bounds, least, times)
            edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(edges[:-1]) == 0
            first = np.searchsorted(runs[:, 0], words.bounds)
            starts = runs[:, 0] - words.bounds[np.searchsorted(words.bounds, runs[:, 0], side="right") - 1]
            collapsed = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                own = (text or "").encode().split()
                if first[i] < first[i + 1]:
                    own = [own[k] for k in np.flatnonzero(kept[words.bounds[i] : words.bounds[i + 1]]).tolist()]
                collapsed.append(b" ".join(own).decode())
            items = pa.StructArray.from_arrays([pa.array(starts), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(kind.value_type))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), items)
            yield pa.record_batch([batch.column("doc_id"), lists, pa.array(collapsed, pa.string())], names=["doc_id", "runs", "collapsed_text"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")


def _stronger(a: Column, b: Column) -> Column:
    """Whether run a has more periods than b; fractions are compared exactly."""
    return a["length"] * b["period"] > b["length"] * a["period"]


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the strongest of them, and digests of all runs and of the collapsed text.

    The strongest run has the most periods; of equal ones the first, then the one of least period.
    """
    found = find_periodic_runs(docs)
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(_stronger(b, a), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
