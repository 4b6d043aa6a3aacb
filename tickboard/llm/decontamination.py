"""Finds benchmark passages in documents by winnowed fingerprints.

A window is a number of consecutive words. Its fingerprint is the least hash of the word n-grams
in it, so a passage shared by both sides always shares a fingerprint. Documents keep only windows
whose fingerprint the benchmark has; those hits are extended to the whole window and joined
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.arrays import (
    Words,
    lower_ascii,
    runs_hash,
    slices,
    sliding_min,
    texts_of,
    whole_windows,
    word_table,
    words_of,
)
from tickboard.llm.common import KeyFilter, read_documents, settle
from tickboard.sources.tables import table_path

#: Words are runs of digits, ASCII letters and all characters beyond ASCII.
_TABLE = word_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
GRAM = 5


def _words(column: pa.Array) -> Words:
    return words_of(lower_ascii(texts_of(column)), _TABLE)


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of every window of `length` words within a text."""
    whole = runs_hash(words.hashes, length)
    gram = min(GRAM, length)
    prints = sliding_min(runs_hash(words.hashes, gram), length - gram + 1)
    at = np.flatnonzero(whole_windows(words.bounds, length, len(whole)))
    return at, prints[at] + np.uint64(length), whole[at] + np.uint64(length)


def _benchmark_windows(items: DataFrame, length: int) -> DataFrame:
    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            words = _words(batch.column("text"))
            sizes = np.diff(words.bounds)
            for n in np.unique(np.minimum(sizes, length)).tolist():
                if n == 0:
                    continue
                at, prints, hashes = _windows(words, n)
                item = np.searchsorted(words.bounds, at, side="right") - 1
                own = np.minimum(sizes[item], length) == n
                columns = [batch.column("item_id").take(pa.array(item[own])), pa.array(np.full(own.sum(), n, np.int32))]
                columns += [pa.array(x[own].view(np.int64)) for x in (prints, hashes)]
                yield pa.record_batch(columns, names=["item_id", "size", "fingerprint", "window"])

    texts = items.select(F.col("item_id").cast("string"), F.col("text"))
    return texts.mapInArrow(rows, "item_id string, size int, fingerprint long, window long")


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, length: int = 10, least: int = 1) -> DataFrame:
    """Per document: doc_id, n_words, hit_words and items.

    A window is `length` consecutive words of a benchmark item, or a whole item of fewer words but
    at least `least`; shorter items are left out.
    hit_words are the places of all document words inside a window, items the ids (as text,
    sorted) of the items whose windows occur. ASCII letters count as lower case. Nulls have no
    words; items without words or id name nothing. Repeated rows are each judged alike; other
    columns are ignored. An empty benchmark hits nothing.
    """
    windows = settle(_benchmark_windows(benchmark, length).where(F.col("size") >= least), "benchmark-windows")
    prints, wholes = KeyFilter(windows, "fingerprint"), KeyFilter(windows, "window")
    sizes = [row[0] for row in windows.select("size").distinct().collect()]

    def scan(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            words = _words(batch.column("text"))
            hits: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for n in sizes:
                at, fingerprints, hashes = _windows(words, n)
                near = np.flatnonzero(prints.has(fingerprints))
                near = near[wholes.has(hashes[near])]
                at, hashes = at[near], hashes[near]
                row = np.searchsorted(words.bounds, at, side="right") - 1
                order = np.lexsort((at, hashes, row))
                at, hashes, row = at[order], hashes[order], row[order]
                cuts = np.flatnonzero((np.diff(row) != 0) | (np.diff(hashes.view(np.int64)) != 0)) + 1
                for a, b in zip([0, *cuts.tolist()] if len(at) else [], [*cuts.tolist(), len(at)]):
                    places = (at[a:b] - words.bounds[row[a]]).astype(np.int32)
                    hits[row[a]].append({"window": int(hashes[a].view(np.int64)), "size": n, "places": places})
            kind = pa.list_(pa.struct({"window": pa.int64(), "size": pa.int32(), "places": pa.list_(pa.int32())}.items()))
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(words.bounds)), pa.array(hits, kind)]
            yield pa.record_batch(columns, names=["doc_id", "text_key", "n_words", "hits"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    schema = "doc_id long, text_key long, n_words long, hits array<struct<window: long, size: int, places: array<int>>>"
    found = settle(texts.mapInArrow(scan, schema), "benchmark-hits")

    holders = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    hits = found.where(F.size("hits") > 0).dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", F.inline("hits"))
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("size") - 1)))
    known = (
        hits.join(holders, "window")
        .select("doc_id", "text_key", covered.alias("words"), "items")
        .groupBy("doc_id", "text_key")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("words")))).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    )
    known = known.withColumnsRenamed({"doc_id": "hit_doc", "text_key": "hit_key"})
    return found.join(known, F.expr("doc_id <=> hit_doc AND text_key = hit_key"), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    found = find_benchmark_words(read_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
