"""Removes long word sequences that an earlier document holds already.

Reference shards are the texts around one repeated anchor (see `repeats`). Each shard gets a
suffix automaton of its words. Passages run through it in order of doc_id and enter it after
their own document has been judged; where the longest match reaches the window length, an
earlier document holds the window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.common import read_documents
from tickboard.llm.repeats import Windows, covered, covered_spans, keyed_texts, passages, shared_windows, with_spans

#: Passages in one automaton; anchors with more are settled by window hashes.
MOST_PASSAGES = 2000


class SuffixAutomaton:
    """Recognises every run of words of the passages added to it."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.longest.append(length)
        return len(self.link) - 1

    def _split(self, source: int, word: bytes) -> int:
        """The state for `word` after `source`, cut so that its longest run ends there."""
        target = self.next[source][word]
        if self.longest[target] == self.longest[source] + 1:
            return target
        clone = self._state(self.longest[source] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = clone
            source = self.link[source]
        return clone

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            state = self._state(self.longest[last] + 1, 0, {})
            source = last
            while source >= 0 and word not in self.next[source]:
                self.next[source][word] = state
                source = self.link[source]
            if source >= 0:
                self.link[state] = self._split(source, word)
            last = state

    def matches(self, words: list[bytes], length: int) -> list[int]:
        """The starts of all runs of `length` words that a passage in the automaton holds."""
        found, state, size = [], 0, 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.longest[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
            if size >= length:
                found.append(i - length + 1)
        return found


def _earlier(length: int):
    def solve(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, doc, automaton, waiting, seen = None, None, SuffixAutomaton(), [], set()
        for batch in source:
            marks = []
            for k, passage, first, body in zip(*(batch.column(c).to_pylist() for c in ("key", "passage", "first_doc", "body"))):
                if k != key:
                    key, doc, automaton, waiting, seen = k, first, SuffixAutomaton(), [], set()
                if passage in seen:
                    marks.append(None)
                    continue
                seen.add(passage)
                if first != doc:
                    for words in waiting:
                        automaton.add(words)
                    doc, waiting = first, []
                words = body.split()
                found = automaton.matches(words, length)
                marks.append(found)
                if len(found) <= len(words) - length:
                    waiting.append(words)
            out = pa.record_batch([batch.column("key"), batch.column("passage"), pa.array(marks, pa.list_(pa.int32()))], names=["key", "passage", "marks"])
            yield out.filter(pc.is_valid(out.column("marks")))

    return solve


def drop_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Each document without the windows of `length` words that a smaller doc_id holds too.

    Returns doc_id, n_words, n_removed and kept_text (the words left, joined by one space). Words
    are runs of anything but ASCII white space. Windows are judged on the input. A null text has
    no words. Documents shorter than a window, documents without an id, and copies under one id
    keep everything that no smaller id holds. Other columns are ignored. The result has one row
    for each row of `docs`, none for an empty table.
    """
    windows = Windows(length, max(1, length // 4), words=True)
    texts = keyed_texts(docs)
    found = passages(texts, windows, "repeated-words")
    undecided = F.min("first_doc") < F.max("first_doc")
    earlier = F.col("least_doc") < F.col("first_doc")
    known = shared_windows(texts, found, windows, _earlier(length), undecided, earlier, MOST_PASSAGES, "word-passages")
    spans = covered_spans(found, known, F.col("doc_id") > F.col("first_doc"))

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            n_words, n_removed, kept = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("spans")):
                words = text.as_py().encode().split()
                gone = covered(runs, len(words), length) if runs.is_valid else np.zeros(0, bool)
                removed = int(np.count_nonzero(gone))
                if removed:
                    words_left = [words[i] for i in np.flatnonzero(~gone).tolist()]
                else:
                    words_left = words
                n_words.append(len(words))
                n_removed.append(removed)
                kept.append(b" ".join(words_left).decode())
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    return with_spans(texts, spans).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document after windows of 50 words seen earlier are removed."""
    kept = drop_repeated_passages(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
