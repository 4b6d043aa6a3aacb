"""Packs documents into training sequences next to lexically similar documents.

Full sequences within one document stand alone. What is left of each document goes to a shard of
bounded size, which holds a BM25 inverted index over its token ids. Shards are runs of documents
in the order of two weighted MinHash terms, so documents that share rare terms tend to meet in one
shard however many shards there are. A seed document asks the index
for unused neighbours, and these fill its sequence; the one that does not fit is cut, and its rest
is the next seed. So only the last sequence of a shard has room left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.arrays import mix, slices, texts_of
from tickboard.llm.common import read_documents, settle
from tickboard.llm.tokens import default_path, encoder, with_end

#: Documents in a shard, on average, and the terms of a seed that are looked up.
SHARD_DOCS, QUERY_TERMS = 4000, 12
#: Documents of each shard, on average, whose places in the order set the bounds between shards.
BOUND_DOCS = 64
#: The usual constants of BM25: how soon repeats stop to count, and how much length does.
K1, B = 1.2, 0.75


class Index:
    """Token ids to the documents that hold them, with BM25 weights."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        n = len(lengths)
        doc = np.repeat(np.arange(n), lengths)
        pairs, count = np.unique(ids.astype(np.int64) * n + doc, return_counts=True)
        term, self.docs = pairs // max(n, 1), pairs % max(n, 1)
        new = np.append(True, term[1:] != term[:-1])[: len(term)]
        number = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        holders = np.diff(np.append(starts, len(term)))
        rarity = np.log1p((n - holders + 0.5) / (holders + 0.5))[number]
        norm = K1 * (1 - B + B * lengths / max(lengths.mean() if n else 1, 1))
        self.weights = rarity * count * (K1 + 1) / (count + norm[self.docs])
        self.bounds = np.append(starts, len(term))
        shared = np.flatnonzero(holders[number] > 1)
        best = shared[np.lexsort((-self.weights[shared], self.docs[shared]))]
        self.terms = number[best]
        self.own = np.searchsorted(self.docs[best], np.arange(n + 1))

    def scores(self, doc: int, n: int) -> np.ndarray:
        """The BM25 score of every document for the heaviest terms of `doc`."""
        out = np.zeros(n)
        for term in self.terms[self.own[doc] : min(self.own[doc + 1], self.own[doc] + QUERY_TERMS)].tolist():
            part = slice(self.bounds[term], self.bounds[term + 1])
            out[self.docs[part]] += self.weights[part]
        return out


def fill(ids: np.ndarray, lengths: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Deals documents into sequences: (document, first id, ids, sequence, place in it)."""
    index, n = Index(ids, lengths), len(lengths)
    unused = lengths > 0
    order = iter(np.flatnonzero(unused).tolist())
    seed, done, sequence = -1, 0, 0
    while True:
        if seed < 0:
            seed, done = next((i for i in order if unused[i]), -1), 0
            if seed < 0:
                return
            unused[seed] = False
        scores = np.where(unused, index.scores(seed, n), -1.0)
        at, current = 0, seed
        seed = -1
        while True:
            take = min(int(lengths[current]) - done, size - at)
            yield current, done, take, sequence, at
            at += take
            if done + take < lengths[current]:
                seed, done = current, done + take
                break
            done = 0
            if at == size:
                break
            current = int(np.argmax(scores))
            if scores[current] <= 0:
                current = next((i for i in order if unused[i]), -1)
                if current < 0:
                    break
            unused[current], scores[current] = False, -1.0
        sequence += 1


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all documents end to end, and the bounds of each document."""
    raw = texts_of(column.cast(pa.large_binary()).view(pa.large_string()))
    return raw.data.view("<u4"), raw.bounds // 4


def holders_of_terms(pieces: DataFrame) -> np.ndarray:
    """For each token id, the number of documents that hold it."""

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64)
        for batch in source:
            more = np.bincount(_terms(batch.column("terms"))[0], minlength=len(held))
            more[: len(held)] += held
            held = more
        at = np.flatnonzero(held)
        yield pa.record_batch([pa.array(at), pa.array(held[at])], names=["term", "n"])

    rows = pieces.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    term = np.asarray(rows["term"])
    out = np.zeros(term.max(initial=-1) + 1, np.int64)
    out[term] = np.asarray(rows["n"])
    return out


def minhash_ranks(holders: np.ndarray) -> np.ndarray:
    """Two random orders of all terms, in which rare terms tend to come first.

    Two documents have the same first term with the probability of their weighted Jaccard
    similarity, where BM25's rarity is the weight. Terms of a single document come last.
    """
    n, ranks = holders.max(initial=0), np.zeros((2, len(holders)), np.int64)
    rarity = np.where(holders > 1, np.log1p((n - holders + 0.5) / (holders + 0.5)), 1e-9)
    for i, rank in enumerate(ranks):
        hashes = mix(np.arange(len(holders), dtype=np.uint64) + np.uint64((i + 1) << 32))
        waits = -np.log(((hashes >> np.uint64(12)) + np.uint64(1)) / 2.0**53) / rarity
        rank[np.argsort(waits, kind="stable")] = np.arange(len(holders))
    return ranks


def with_shards(pieces: DataFrame) -> DataFrame:
    """Puts documents with the same MinHash terms into one shard, in the column shard.

    Where too many share the first term, the second one splits them, and then the hash `place`.
    """
    ranks = pieces.sparkSession.sparkContext.broadcast(minhash_ranks(holders_of_terms(pieces)))

    def order(batch: pa.RecordBatch) -> np.ndarray:
        terms, bounds = _terms(batch.column("terms"))
        first, second = (np.minimum.reduceat(rank[terms], bounds[:-1]) for rank in ranks.value)
        return first << 41 | second << 19 | np.asarray(batch.column("place")) & (2**19 - 1)

    def orders(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            if batch.num_rows:
                yield pa.record_batch([pa.array(order(batch))], names=["at"])

    every = max(1, SHARD_DOCS // BOUND_DOCS)
    some = pieces.where(F.pmod(F.shiftright("place", 19), F.lit(every)) == 0).select("place", "terms")
    some = np.sort(np.asarray(some.mapInArrow(orders, "at long").toArrow()["at"]))
    shards = max(1, len(some) * every // SHARD_DOCS)
    bounds = some[np.arange(1, shards) * len(some) // shards]

    def place(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            if batch.num_rows:
                shard = np.searchsorted(bounds, order(batch), side="right")
                yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(shard)], names=[*kept, "shard"])

    kept = [c for c in pieces.columns if c not in ("place", "terms")]
    return pieces.mapInArrow(place, pieces.select(*kept).schema.add("shard", "long"))


def pack(docs: DataFrame, tokenizer: str, end: int, size: int = 1024, apart: str | None = None) -> DataFrame:
    """Where each piece of each document goes, in sequences of `size` ids.

    Every text is encoded and followed by the id `end`. Returns doc_id, start (its ids before the
    piece), length, ids_crc32, doc_tokens, sequence_id and offset; the pieces of a sequence leave
    no gap. Null texts hold only `end`; repeated ids and rows are packed one by one, other columns
    are ignored, and an empty table gives no piece. Documents that differ in the column `apart`, such
    as their language, never share a sequence; nulls count as one value.
    """

    def encode(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source, size=1_000_000):
            ids, bounds = with_end(*encoder(tokenizer).encode(batch.column("text")), end)
            raw, full, rest = ids.astype("<u4").tobytes(), [], []
            small = ids.astype("<u2") if ids.max(initial=0) < 2**16 else ids
            held = np.unique(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) << 32 | ids)
            cuts = np.searchsorted(held >> 32, np.arange(len(bounds))).tolist()
            terms = held.astype("<u4")
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                cut = b - (b - a) % size
                full.append([zlib.crc32(raw[4 * i : 4 * (i + size)]) for i in range(a, cut, size)])
                rest.append(small[cut:b].tobytes())
            columns = [batch.column("doc_id"), batch.column("apart"), batch.column("place"), pa.array(np.diff(bounds)), pa.array(full, pa.list_(pa.int64())), pa.array(rest, pa.binary())]
            columns.append(pa.array([terms[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))
            yield pa.record_batch(columns, names=["doc_id", "apart", "place", "doc_tokens", "full", "rest", "terms"])

    def deal(table: pa.Table) -> pa.Table:
        table = table.sort_by([("apart", "ascending"), ("doc_id", "ascending"), ("doc_tokens", "ascending")])
        shard = table["shard"][0].as_py() << 32
        tokens = np.asarray(table["doc_tokens"])
        lengths = tokens % size
        rest = [np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4").astype("<u4") for x, n in zip(table["rest"].to_pylist(), lengths.tolist())]
        doc, start, length, crc, sequence, offset = [], [], [], [], [], []
        n = 0
        for i, sums in enumerate(table["full"].to_pylist()):
            for k, value in enumerate(sums):
                for column, x in zip((doc, start, length, crc, sequence, offset), (i, k * size, size, value, shard + n, 0)):
                    column.append(x)
                n += 1
        kinds = table["apart"].to_pylist()
        cuts = [i for i in range(len(kinds)) if i == 0 or kinds[i] != kinds[i - 1]] + [len(kinds)]
        for a, b in zip(cuts, cuts[1:]):
            used = 0
            for i, first, take, number, at in fill(np.concatenate(rest[a:b]), lengths[a:b], size):
                i, used = a + i, number + 1
                value = zlib.crc32(rest[i][first : first + take].tobytes())
                for column, x in zip((doc, start, length, crc, sequence, offset), (i, tokens[i] - lengths[i] + first, take, value, shard + n + number, at)):
                    column.append(x)
            n += used
        columns = {"doc_id": table["doc_id"].take(pa.array(doc, pa.int64())), "start": start, "length": length, "ids_crc32": crc}
        columns |= {"doc_tokens": tokens[doc] if doc else [], "sequence_id": sequence, "offset": offset}
        return pa.table({k: v if isinstance(v, pa.ChunkedArray) else pa.array(v, pa.int64()) for k, v in columns.items()})

    place = F.xxhash64(F.coalesce(F.col("doc_id"), F.monotonically_increasing_id()), F.length("text"))
    kind = (F.lit(None) if apart is None else F.col(apart)).cast("string").alias("apart")
    texts = docs.select(F.col("doc_id").cast("long"), kind, place.alias("place"), F.col("text"))
    pieces = texts.mapInArrow(encode, "doc_id long, apart string, place long, doc_tokens long, full array<long>, rest binary, terms binary")
    pieces = with_shards(settle(pieces, "token-pieces"))
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return pieces.groupBy("shard").applyInArrow(deal, schema)


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids."""
    return pack(read_documents(spark, folder), default_path(), end=0)
