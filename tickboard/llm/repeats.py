"""Finds text windows that occur more than once, without comparing documents with each other.

A window is a fixed number of consecutive items (words or bytes) of one text. Its anchor is the
item n-gram in it with the least hash, so equal windows have equal anchors. Neighbouring windows
mostly share their anchor; such a run of windows is handled as one passage:

1. Count anchors. A window whose anchor occurs once is unique.
2. For repeated anchors, reduce equal passages to one row each (`passages`).
3. Only anchors with several different passages need their texts: a solver gets all texts of an
   anchor and says which windows they share. Anchors with more passages than a solver may hold
   are settled by counting window hashes instead, which needs no group in one place.

Hot passages cost one row per map task and anchor, and no step pairs documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.llm.arrays import (
    WHITE_SPACE,
    byte_values,
    mix,
    prefix_sums,
    range_hash,
    runs_hash,
    slices,
    sliding_min,
    texts_of,
    whole_windows,
    word_table,
    words_of,
)
from tickboard.llm.common import KeyFilter, settle

_PLACE = np.uint64(2**24 - 1)


@dataclass
class Runs:
    """Runs of windows with one anchor: row of the text, first item, number of windows, keys."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    passage: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class Windows:
    """`length` items to a window, `anchor` items to an anchor; items are words or bytes."""

    length: int
    anchor: int
    words: bool

    def items(self, column: pa.Array):
        texts = texts_of(column)
        if self.words:
            words = words_of(texts, word_table(WHITE_SPACE))
            return texts, words.hashes, words.bounds, words.starts, words.ends
        place = np.arange(len(texts.data))
        return texts, byte_values(texts.data), texts.bounds, place, place + 1

    def runs(self, column: pa.Array) -> tuple[np.ndarray, Runs]:
        """The bytes of all texts and the runs of windows in them."""
        texts, values, bounds, starts, ends = self.items(column)
        grams = runs_hash(values, self.anchor, mixed=False)
        packed = (grams & ~_PLACE) | (np.arange(len(grams), dtype=np.uint64) & _PLACE)
        least = sliding_min(packed, self.length - self.anchor + 1)
        at = np.flatnonzero(whole_windows(bounds, self.length, len(least)))
        place = at + (((least[at] & _PLACE).astype(np.int64) - at) & int(_PLACE))
        new = np.ones(len(at), dtype=bool)
        new[1:] = (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(at)))
        start = at[first]
        end = start + count - 1
        row = np.searchsorted(bounds, start, side="right") - 1
        passage = range_hash(prefix_sums(values), start, end + self.length) + count.astype(np.uint64)
        low, high = (starts[start], ends[end + self.length - 1]) if len(start) else (start, start)
        return texts.data, Runs(row, start - bounds[row], count, mix(grams[place[first]]), passage, low, high)


def _select(df: DataFrame, windows: Windows, schema: str, pick: Callable) -> DataFrame:
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            data, runs = windows.runs(batch.column("text"))
            yield pick(batch, data, runs)

    return df.mapInArrow(batches, schema)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def passages(texts: DataFrame, windows: Windows, name: str) -> DataFrame:
    """Every run of windows whose anchor is repeated: doc_id, text_key, key, passage, start, windows.

    `texts` has doc_id, text and text_key; the last tells apart texts that share an id.
    """

    def keys(batch, data, runs):
        return pa.record_batch([_signed(runs.key)], names=["key"])

    repeated = _select(texts, windows, "key long", keys).groupBy("key").count().where("count > 1")
    seen = KeyFilter(repeated)

    def rows(batch, data, runs):
        at = np.flatnonzero(seen.has(runs.key))
        row = pa.array(runs.row[at])
        return pa.record_batch(
            [
                batch.column("doc_id").take(row),
                batch.column("text_key").take(row),
                _signed(runs.key[at]),
                _signed(runs.passage[at]),
                pa.array(runs.start[at].astype(np.int32)),
                pa.array(runs.windows[at].astype(np.int32)),
            ],
            names=["doc_id", "text_key", "key", "passage", "start", "windows"],
        )

    schema = "doc_id long, text_key long, key long, passage long, start int, windows int"
    return settle(_select(texts, windows, schema, rows), name)


def shared_windows(
    texts: DataFrame,
    found: DataFrame,
    windows: Windows,
    solve: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    undecided: Column,
    shared: Column,
    most: int,
    name: str,
) -> DataFrame:
    """Per distinct passage: first_doc, copies, and `marks`, the windows that other passages share.

    `undecided` is an aggregate over the passages of a key; where it is false, no marks are needed.
    `solve` gets (key, passage, first_doc, body) with the rows of a key together, and returns
    (key, passage, marks). For keys with more than `most` passages, `shared` decides from
    first_doc and, over all passages that hold the window, least_doc and holders.
    """
    distinct = found.groupBy("key", "passage").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"))
    distinct = settle(distinct, name)
    several = distinct.groupBy("key").agg(F.count("*").alias("passages"), undecided.alias("undecided"))
    several = several.where("passages > 1 and undecided").drop("undecided")
    open_ = distinct.join(several, "key")
    wanted = KeyFilter(open_, F.col("passage").bitwiseXOR(F.coalesce("first_doc", F.lit(0))))

    def bodies(batch, data, runs):
        doc = np.asarray(batch.column("doc_id").fill_null(0), dtype=np.int64)
        at = np.flatnonzero(wanted.has(runs.passage.view(np.int64) ^ doc[runs.row]))
        # The filter may let through other documents than first_doc, so each keeps its own row.
        who = np.asarray(batch.column("doc_id").dictionary_encode("encode").indices)[runs.row]
        at = at[np.lexsort((who[at], runs.passage[at]))]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (runs.passage[at[1:]] != runs.passage[at[:-1]]) | (who[at[1:]] != who[at[:-1]])
        at = at[new]
        blob = data.tobytes()
        body = pa.array([blob[a:b] for a, b in zip(runs.low[at].tolist(), runs.high[at].tolist())], pa.binary())
        return pa.record_batch(
            [_signed(runs.passage[at]), batch.column("doc_id").take(pa.array(runs.row[at])), body],
            names=["passage", "body_doc", "body"],
        )

    body = _select(texts, windows, "passage long, body_doc long, body binary", bodies)
    full = open_.join(body, "passage").where("first_doc <=> body_doc").select("key", "passage", "first_doc", "passages", "body")
    full = settle(full, name)
    few = full.where(F.col("passages") <= most).select("key", "passage", "first_doc", "body")
    solved = few.repartition("key").sortWithinPartitions("key", "first_doc", "passage").mapInArrow(
        solve, "key long, passage long, marks array<int>"
    )

    def each(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source, "body"):
            column = batch.column("body").cast(pa.large_binary()).view(pa.large_string())
            _, values, bounds, _, _ = windows.items(column)
            whole = runs_hash(values, windows.length)
            at = np.flatnonzero(whole_windows(bounds, windows.length, len(whole)))
            row = np.searchsorted(bounds, at, side="right") - 1
            rows = pa.array(row)
            yield pa.record_batch(
                [*(batch.column(c).take(rows) for c in ("key", "passage", "first_doc")), _signed(whole[at]), pa.array((at - bounds[row]).astype(np.int32))],
                names=["key", "passage", "first_doc", "window", "mark"],
            )

    many = full.where(F.col("passages") > most).dropDuplicates(["key", "passage"])
    many = many.mapInArrow(each, "key long, passage long, first_doc long, window long, mark int")
    holders = many.groupBy("window").agg(F.min("first_doc").alias("least_doc"), F.count("*").alias("holders"))
    counted = many.join(holders, "window").where(shared).groupBy("key", "passage").agg(F.collect_list("mark").alias("marks"))
    return settle(distinct.join(solved.unionByName(counted), ["key", "passage"], "left"), name)


def covered_spans(found: DataFrame, passages_: DataFrame, whole: Column) -> DataFrame:
    """Per text, the first items of all its repeated windows, as (start, windows) runs.

    `whole` says from doc_id, first_doc and copies whether all windows of a passage count;
    otherwise those in `marks` do.
    """
    rows = found.join(passages_, ["key", "passage"])
    marked = F.transform("marks", lambda m: F.struct((F.col("start") + m).alias("start"), F.lit(1).alias("windows")))
    spans = F.when(whole, F.array(F.struct("start", "windows"))).otherwise(marked)
    rows = rows.select("doc_id", "text_key", spans.alias("spans")).where(F.size("spans") > 0)
    return rows.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Every text with its spans; null where it has none."""
    same = texts["doc_id"].eqNullSafe(spans["doc_id"]) & (texts["text_key"] == spans["text_key"])
    return texts.join(spans, same, "left").select(texts["doc_id"], texts["text"], "spans")


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))


def covered(spans: pa.Scalar, n: int, length: int) -> np.ndarray:
    """Which of n items lie in a repeated window."""
    edges = np.zeros(n + 1, dtype=np.int64)
    if spans.is_valid:
        start = np.asarray(spans.values.field("start"), dtype=np.int64)
        windows = np.asarray(spans.values.field("windows"), dtype=np.int64)
        np.add.at(edges, start, 1)
        np.add.at(edges, np.minimum(start + windows + length - 1, n), -1)
    return np.cumsum(edges[:n]) > 0
