"""Token ids of a corpus in compressed blocks, in order of document id.

Ids are coded with a static range asymmetric numeral system. One frequency table, counted over
the whole corpus, serves all blocks. A block holds whole documents; its ids are dealt over
interleaved coder states ("lanes") that share one stream of words. Checkpoints keep the lanes'
states and the place in the stream, so decoding may start at any of them, and checksums cover the
stream and the ids. Blocks are rows of a Parquet table: any store that Spark writes can hold
them, and a lost task is simply written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.arrays import slices
from tickboard.llm.common import read_documents, settle
from tickboard.llm.tokens import default_path, encoder, with_end
from tickboard.session import run_dir

#: Frequencies add up to 2**SCALE; states stay at or above 2**31 and give off 32-bit words.
SCALE = 20
_LOW = np.uint64(2**31)
#: Coder states of a full block, ids of each lane between checkpoints, and ids in a block.
LANES, STEPS, BLOCK = 2048, 128, 1_000_000


@dataclass(frozen=True)
class Table:
    """Symbols number the ids in use. Per symbol: its frequency and the sum of those before it."""

    ids: np.ndarray
    symbols: np.ndarray
    frequency: np.ndarray
    before: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, counts: np.ndarray) -> Table:
        """Scales counts to frequencies of at least 1 that add up to 2**SCALE."""
        order = np.argsort(ids)
        ids, counts = ids[order].astype(np.uint32), counts[order].astype(np.float64)
        spare = 2**SCALE - len(ids)
        if spare < 0:
            raise ValueError(f"{len(ids)} different ids; a table holds {2**SCALE}")
        frequency = 1 + np.floor(counts / max(counts.sum(), 1) * spare).astype(np.int64)
        if len(ids):
            frequency[np.argmax(frequency)] += 2**SCALE - frequency.sum()
        before = np.cumsum(frequency) - frequency
        slots = np.repeat(np.arange(len(ids)), frequency).astype(np.uint32)
        symbols = np.zeros(int(ids.max(initial=0)) + 1, dtype=np.int64)
        symbols[ids] = np.arange(len(ids))
        return cls(ids, symbols, frequency.astype(np.uint64), before.astype(np.uint64), slots)


def encode_block(ids: np.ndarray, table: Table) -> dict:
    """The stream, checkpoints and checksums of one block."""
    lanes = int(min(LANES, max(1, len(ids) // STEPS)))
    rows = -(-len(ids) // lanes)
    symbols = table.symbols[ids]
    state = np.full(lanes, _LOW)
    words, sizes, kept = [], [], []
    low, half, scale = np.uint64(2**32 - 1), np.uint64(32), np.uint64(SCALE)
    for row in range(rows - 1, -1, -1):
        part = symbols[row * lanes : (row + 1) * lanes]
        frequency, own = table.frequency[part], state[: len(part)]
        full = own >= frequency << np.uint64(63 - SCALE)
        out = own[full]
        words.append((out & low).astype(np.uint32))
        sizes.append(len(out))
        own[full] = out >> half
        whole = own // frequency
        own[:] = (whole << scale) + (own - whole * frequency) + table.before[part]
        if row % STEPS == 0:
            kept.append(state.copy())
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    ends = np.cumsum([0, *sizes[::-1]])
    return {
        "lanes": lanes,
        "stream": stream.tobytes(),
        "checkpoints": np.concatenate(kept[::-1]).tobytes() if kept else b"",
        "places": [int(ends[row]) for row in range(0, rows, STEPS)],
        "stream_crc32": zlib.crc32(stream.tobytes()),
        "ids_crc32": zlib.crc32(ids.astype(np.uint32).tobytes()),
    }


def decode_block(block: dict, n: int, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from checkpoint `first` up to checkpoint `last`, of a block with n ids."""
    if zlib.crc32(block["stream"]) != block["stream_crc32"]:
        raise ValueError("the stream of a block is damaged")
    lanes = block["lanes"]
    stream = np.frombuffer(block["stream"], np.uint32).astype(np.uint64)
    states = np.frombuffer(block["checkpoints"], np.uint64).reshape(-1, lanes)
    start, stop = first * STEPS * lanes, n if last is None else min(n, last * STEPS * lanes)
    out = np.empty(max(stop - start, 0), dtype=np.uint32)
    if not len(out):
        return out
    state, place = states[first].copy(), block["places"][first]
    mask, half, scale = np.uint64(2**SCALE - 1), np.uint64(32), np.uint64(SCALE)
    for at in range(start, stop, lanes):
        own = state[: min(lanes, stop - at)]
        slot = own & mask
        symbol = table.slots[slot]
        out[at - start : at - start + len(own)] = symbol
        own[:] = table.frequency[symbol] * (own >> scale) + slot - table.before[symbol]
        short = np.flatnonzero(own < _LOW)
        own[short] = own[short] << half | stream[place : place + len(short)]
        place += len(short)
    return table.ids[out]


_BLOCK = (
    "part int, start long, doc_ids array<long>, lengths array<long>, lanes int, stream binary, "
    "checkpoints binary, places array<long>, stream_crc32 long, ids_crc32 long"
)


def token_ids(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Per text: doc_id, n_tokens and ids (little-endian, of two bytes if all fit, else four).

    part is the number of the row's partition, start how many ids come before it there.
    """

    def encode(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = encoder(tokenizer).tokenizer.get_vocab_size() > 2**16 or end >= 2**16
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(source, size=1_000_000):
            ids, bounds = with_end(*encoder(tokenizer).encode(batch.column("text")), end)
            data, size = (ids.astype("<u4"), 4) if wide else (ids.astype("<u2"), 2)
            values = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * size).astype(np.int32)), pa.py_buffer(data)])
            columns = [batch.column("doc_id"), pa.array(np.full(len(bounds) - 1, part, np.int32)), pa.array(bounds[:-1] + before), pa.array(np.diff(bounds)), values]
            yield pa.record_batch(columns, names=["doc_id", "part", "start", "n_tokens", "ids"])
            before += len(ids)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return texts.mapInArrow(encode, "doc_id long, part int, start long, n_tokens long, ids binary")


def numbers(column: pa.Array, n_tokens: int) -> np.ndarray:
    """All ids of a column of `token_ids`, end to end."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data.view("<u2" if len(data) == 2 * n_tokens else "<u4")


def write_token_blocks(docs: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Writes the ids of every document, each followed by `end`, to a new folder `path`.

    `path`/table holds the shared frequencies, `path`/blocks the blocks. Blocks in order of
    part and start are in order of doc_id; a missing id comes first. Null texts hold only `end`, repeated ids and rows
    are kept side by side, an empty table gives no blocks, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = texts.repartitionByRange(parts, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    tokens = settle(token_ids(ranged, tokenizer, end), "token-ids")

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in source:
            own = np.bincount(numbers(batch.column("ids"), pc.sum(batch.column("n_tokens")).as_py() or 0))
            total = np.pad(total, (0, max(0, len(own) - len(total))))
            total[: len(own)] += own
        ids = np.flatnonzero(total)
        yield pa.record_batch([pa.array(ids), pa.array(total[ids])], names=["id", "count"])

    counts = tokens.select("n_tokens", "ids").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    counts.coalesce(1).write.parquet(f"{path}/table")
    table = read_table(spark, path)

    def code(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        docs_, at, following = [], (0, 0), (0, 0)

        def done() -> pa.RecordBatch:
            row = {"part": at[0], "start": at[1], "doc_ids": docs_, "lengths": [len(x) for x in held]}
            return pa.RecordBatch.from_pylist([row | encode_block(np.concatenate(held), table.value)], schema=_arrow_schema())

        for batch in source:
            for doc, part, start, n, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "part", "start", "n_tokens", "ids"))):
                if held and ((part, start) != following or start + n - at[1] > BLOCK):
                    yield done()
                    held, docs_ = [], []
                if not held:
                    at = part, start
                held.append(np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4"))
                docs_.append(doc)
                following = part, start + n
        if held:
            yield done()

    tokens.mapInArrow(code, _BLOCK).write.option("compression", "none").parquet(f"{path}/blocks")


def _arrow_schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    kinds = {"part": pa.int32(), "start": pa.int64(), "doc_ids": longs, "lengths": longs, "lanes": pa.int32(), "stream": pa.binary()}
    kinds |= {"checkpoints": pa.binary(), "places": longs, "stream_crc32": pa.int64(), "ids_crc32": pa.int64()}
    return pa.schema(kinds.items())


def read_table(spark: SparkSession, path: str):
    """The frequency table of a folder, on every executor; it has a row for each known id at most."""
    rows = spark.read.schema("id long, count long").parquet(f"{path}/table").toArrow()
    return spark.sparkContext.broadcast(Table.of(np.asarray(rows["id"]), np.asarray(rows["count"])))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Decodes all blocks: doc_id, start (ids of all documents before), n_tokens, ids_crc32."""
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    sizes = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).orderBy("part").toArrow()
    before = dict(zip(parts["part"].to_pylist(), (np.cumsum(parts["size"]) - np.asarray(parts["size"])).tolist()))
    table = read_table(spark, path)

    def decode(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(block["lengths"], np.int64)
                ids = decode_block(block, int(lengths.sum()), table.value)
                raw = ids.tobytes()
                if zlib.crc32(raw) != block["ids_crc32"]:
                    raise ValueError("a block decodes to other ids than were written")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), lengths.tolist())]
                starts = pa.array(before[block["part"]] + block["start"] + ends - lengths)
                yield pa.record_batch([pa.array(block["doc_ids"], pa.int64()), starts, pa.array(lengths), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents and returns what the files hold for each."""
    path = run_dir(spark, "token-blocks")
    write_token_blocks(read_documents(spark, folder), path, default_path(), end=2)
    return read_token_blocks(spark, path)
