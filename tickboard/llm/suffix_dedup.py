"""Removes byte strings that occur more than once anywhere in a corpus, by prefix-free parsing.

Passages around repeated anchors (see `repeats`) form highly repetitive texts. Each task parses
its passages: a rolling hash cuts them into phrases that end with a trigger string, equal phrases
are stored once in a dictionary, and the parse is the list of phrase numbers. No phrase suffix is
a prefix of another, so the suffix array of the small dictionary and that of the parse together
put all text positions in corpus order. Repeated strings are neighbours in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.arrays import byte_values, runs_hash, texts_of
from tickboard.llm.common import read_documents
from tickboard.llm.repeats import Windows, covered, covered_spans, keyed_texts, passages, shared_windows, with_spans

#: Bytes in a trigger string, and the mean number of bytes between triggers.
TRIGGER, PHRASE = 8, 32
#: Passages of one anchor in one suffix array; anchors with more are settled by window hashes.
MOST_PASSAGES = 20_000
#: Bytes of passages that a task sorts at a time; an anchor's passages stay together.
SORTED_BYTES = 1_000_000


def _heads(keys: np.ndarray) -> np.ndarray:
    """Per place of sorted keys, the first place with an equal key."""
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def suffix_ranks(first: np.ndarray, ends: np.ndarray, size: int = 1) -> np.ndarray:
    """The rank of each suffix, read up to its own end; equal suffixes have equal ranks.

    `first` orders the suffixes by `size` symbols. Each round doubles the symbols that count and
    sorts only suffixes that still share a rank and go on.
    """
    order = np.argsort(first)
    heads = _heads(first[order])
    ranks = np.empty(len(first), dtype=np.int64)
    ranks[order] = heads + 1
    shared = np.bincount(heads, minlength=len(first) + 1)
    rest = order[shared[heads] > 1]
    while len(rest):
        after = np.zeros(len(rest), dtype=np.int64)
        inside = rest + size < ends[rest]
        after[inside] = ranks[rest[inside] + size]
        pairs = ranks[rest] * (len(ranks) + 1) + after
        order = np.argsort(pairs)
        rest, pairs, after = rest[order], pairs[order], after[order]
        heads = _heads(pairs)
        ranks[rest] += heads - _heads(ranks[rest])
        rest = rest[(np.bincount(heads, minlength=len(heads))[heads] > 1) & (after > 0)]
        size *= 2
    return ranks


def _eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts as they do."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.lib.stride_tricks.as_strided(padded, (len(data), 8), (1, 1)).copy().view(">u8")[:, 0].astype(np.uint64)


def _seven(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Orders suffixes by their next seven bytes; one that ends sooner comes first."""
    left = np.minimum(ends - np.arange(len(data)), 7).astype(np.uint64)
    unused = np.uint64(8) * (np.uint64(8) - left)
    return (_eight(data) >> unused << unused) | left


def _pieces(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of several pieces, end to end."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def corpus_order(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two sort keys that put all positions of the texts in the order of their suffixes."""
    triggers = runs_hash(byte_values(data), TRIGGER) % np.uint64(PHRASE) == 0
    at = np.flatnonzero(triggers)
    text = np.searchsorted(bounds, at, side="right") - 1
    at = at[at + TRIGGER <= bounds[text + 1]]
    heads = bounds[:-1][np.diff(bounds) > 0]
    starts = np.union1d(heads, at)
    limit = bounds[np.searchsorted(bounds, starts, side="right")]
    following = np.append(starts[1:], len(data))
    last = following >= limit
    ends = np.where(last, limit, following + TRIGGER)

    blob = data.tobytes()
    numbers: dict[bytes, int] = {}
    parse = np.array([numbers.setdefault(blob[a:b], len(numbers)) for a, b in zip(starts.tolist(), ends.tolist())], dtype=np.int64)
    lengths = np.fromiter(map(len, numbers), dtype=np.int64, count=len(numbers))
    dictionary = np.frombuffer(b"".join(numbers), dtype=np.uint8)
    offsets = np.cumsum(lengths) - lengths
    suffix_ends = np.repeat(offsets + lengths, lengths)
    suffixes = suffix_ranks(_seven(dictionary, suffix_ends), suffix_ends, 7)

    phrase_ends = np.flatnonzero(last) + 1
    phrase_ends = phrase_ends[np.searchsorted(phrase_ends, np.arange(len(starts)), side="right")]
    rest = np.append(suffix_ranks(suffixes[offsets[parse]], phrase_ends), 0)
    after = np.where(last, 0, rest[1:])

    sizes = np.where(last, limit, following) - starts
    return suffixes[_pieces(offsets[parse], sizes)], np.repeat(after, sizes)


def repeated_starts(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """The starts of all strings of `length` bytes that occur at least twice in the texts."""
    suffix, after = corpus_order(data, bounds)
    sizes = np.maximum(np.diff(bounds) - length + 1, 0)
    starts = _pieces(bounds[:-1], sizes)
    order = starts[np.argsort(suffix[starts] * (int(after.max(initial=0)) + 1) + after[starts])]
    eight = _eight(data)
    same = np.ones(max(len(order) - 1, 0), dtype=bool)
    for step in sorted({*range(0, length - 7, 8), max(length - 8, 0)}):
        left = np.flatnonzero(same)
        same[left] = eight[order[left] + step] == eight[order[left + 1] + step]
    twice = np.zeros(len(order), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    return np.sort(order[twice])


def _elsewhere(length: int):
    def marks(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        ids = np.stack([np.asarray(table["key"]), np.asarray(table["passage"])], axis=1)
        _, one = np.unique(ids, axis=0, return_index=True)
        batch = table.take(pa.array(np.sort(one))).combine_chunks().to_batches()[0]
        texts = texts_of(batch.column("body").cast(pa.large_binary()).view(pa.large_string()))
        found = repeated_starts(texts.data, texts.bounds, length)
        row = np.searchsorted(texts.bounds, found, side="right") - 1
        offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
        values = pa.ListArray.from_arrays(pa.array(offsets), pa.array((found - texts.bounds[row]).astype(np.int32)))
        return pa.record_batch([batch.column("key"), batch.column("passage"), values], names=["key", "passage", "marks"])

    def solve(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in source:
            keys = np.asarray(batch.column("key"))
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            ends = np.cumsum(np.asarray(pc.binary_length(batch.column("body"))))
            done = 0
            for a in cuts[:-1]:
                new_key = a > 0 or (held and held[-1].column("key")[-1].as_py() != keys[0])
                waiting = size + (int(ends[a - 1]) if a else 0) - (int(ends[done - 1]) if done else 0)
                if new_key and waiting >= SORTED_BYTES:
                    yield marks([*held, *([batch.slice(done, a - done)] if a > done else [])])
                    held, size, done = [], 0, a
            if len(keys) > done:
                held.append(batch.slice(done))
                size += int(ends[-1]) - (int(ends[done - 1]) if done else 0)
        if held:
            yield marks(held)

    return solve


def drop_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each document without the strings of `length` bytes that start anywhere else as well.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept, the UTF-8 bytes
    left; a cut may fall within a character. Strings are judged on the input and never cross
    documents; overlapping repeats within one document count. A null text is empty. Texts shorter
    than a string stay whole, and copies of a text are all emptied. Rows that repeat an id count
    as documents of their own. Other columns are ignored. The result has one row for each row of
    `docs`, none for an empty table.
    """
    windows = Windows(length, max(1, 7 * length // 25), words=False)
    texts = keyed_texts(docs)
    found = passages(texts, windows, "repeated-bytes")
    undecided = F.min("copies") == 1
    known = shared_windows(texts, found, windows, _elsewhere(length), undecided, F.col("holders") > 1, MOST_PASSAGES, "byte-passages")
    spans = covered_spans(found, known, F.col("copies") > 1)

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            sizes, removed, n_spans, kept = [], [], [], []
            for text, runs in zip(batch.column("text"), batch.column("spans")):
                body = text.as_py().encode()
                sizes.append(len(body))
                if runs.is_valid:
                    gone = covered(runs, len(body), length)
                    removed.append(int(np.count_nonzero(gone)))
                    n_spans.append(int(np.count_nonzero(np.diff(gone, prepend=False) & gone)))
                    body = np.frombuffer(body, np.uint8)[~gone].tobytes()
                else:
                    removed.append(0)
                    n_spans.append(0)
                kept.append(body)
            columns = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, n_spans)), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_spans(texts, spans).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document after strings of 200 bytes found elsewhere are removed."""
    kept = drop_repeated_strings(read_documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
