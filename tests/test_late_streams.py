"""Streams with late ticks: each row is judged against the watermark of the batch it arrives in.

The ticks are made up for the tests. Each list in BATCHES lands as one file and is
read as one micro-batch; the last batch holds one tick far in the future, so the
watermark closes every earlier window.
"""

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tickboard import schemas
from tickboard.plans import boards
from tickboard.session import settings
from tickboard.sources.sinks import read_result
from tickboard.sources.tables import read_stream, read_table
from tickboard.streaming import jobs
from tickboard.streaming.lateness import start_late_report
from tickboard.streaming.queries import wait
from tickboard.streaming.standings import open_leaderboard

BASE = 1_748_822_400  # 2025-06-02 00:00:00 UTC, a multiple of 300 s
DELAY = 10

# (seconds after BASE, symbol, price); None prices and symbols are invalid ticks.
BATCHES = [
    [(100, "AAA", 5.0), (290, "BBB", 7.0), (290, "CCC", 7.0), (30, None, 99.0)],
    [(295, "DDD", 6.0), (650, "AAA", 1.0), (640, "BBB", 2.0), (20, "EEE", None)],
    [(299, "ZZZ", 50.0), (590, "YYY", 40.0), (635, "CCC", 3.0), (700, "DDD", 0.5), (640, "AAA", 3.0)],
    [(1000, "AAA", 2.0), (1005, "BBB", 2.0), (1195, "CCC", 8.0)],
    [(10**7, "END", 0.0)],
]


def counted_pairs(size: int, slide: int):
    """Brute force: (window end, symbol, price) for every valid tick counted in a window."""
    out, latest = [], None
    for batch in BATCHES:
        wm = None if latest is None else latest - DELAY
        valid = [(t, s, p) for t, s, p in batch if s is not None and p is not None]
        for t, s, p in valid:
            k = t // slide
            while k * slide > t - size:
                end = k * slide + size
                if wm is None or end > wm:
                    out.append((end, s, p))
                k -= 1
        if valid:
            latest = max([latest or 0] + [t for t, _, _ in valid])
    closed = latest - DELAY
    return [x for x in out if x[0] <= closed]


def text(end: int) -> str:
    return dt.datetime.fromtimestamp(BASE + end, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


@pytest.fixture()
def source():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(folder, "quote_ticks.parquet")
    os.makedirs(table)
    tick_id = 0
    for i, batch in enumerate(BATCHES):
        rows = []
        for t, s, p in batch:
            tick_id += 1
            ts = dt.datetime.fromtimestamp(BASE + t, dt.timezone.utc)
            rows.append((tick_id, ts, s, p, ts))
        arrays = list(zip(*rows))
        data = pa.table(
            {
                "tick_id": pa.array(arrays[0], pa.int64()),
                "ts": pa.array(arrays[1], pa.timestamp("us", tz="UTC")),
                "symbol": pa.array(arrays[2], pa.string()),
                "price": pa.array(arrays[3], pa.float64()),
                "received_ts": pa.array(arrays[4], pa.timestamp("us", tz="UTC")),
            }
        )
        path = os.path.join(table, f"part-{i:03d}.parquet")
        pq.write_table(data, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_top_price_drops_rows_of_windows_closed_by_the_batch_watermark(spark, source):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ticks = read_stream(spark, source, "quote_ticks", max_files_per_trigger=1)
    for _ in range(2):
        wait(
            jobs.start_top_price(
                ticks, f"{out}/sink", f"{out}/chk", delay=f"{DELAY} seconds", exact_lateness=True
            )
        )
    got = sorted(tuple(r) for r in read_result(spark, f"{out}/sink", schemas.TOP_PRICE_ROW).collect())
    best = {}
    for end, s, p in counted_pairs(300, 300):
        if end not in best or (-p, s) < (-best[end][1], best[end][0]):
            best[end] = (s, p)
    expected = sorted((s, p, text(end), "1") for end, (s, p) in best.items())
    assert got == expected
    # The late 50.0 of ZZZ arrives after the first window closed and never counts.
    assert ("ZZZ", 50.0, text(300), "1") not in got


@pytest.mark.parametrize("horizons", [[(60, 10, "1")], [(60, 10, "1"), (300, 10, "5"), (900, 10, "15")]])
def test_leaderboard_means_count_only_rows_of_open_windows(spark, source, horizons):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ticks = read_stream(spark, source, "quote_ticks", max_files_per_trigger=1)
    wait(
        jobs.start_leaderboard(
            ticks, f"{out}/sink", f"{out}/chk", horizons, n=3,
            delay=f"{DELAY} seconds", exact_lateness=True,
        )
    )
    got = sorted(
        (r.symbol, round(r.average, 9), r.timestamp, r.aggregation_type)
        for r in read_result(spark, f"{out}/sink", schemas.LEADERBOARD_ROW).collect()
    )
    sums = {}
    for size, slide, tag in horizons:
        for end, s, p in counted_pairs(size, slide):
            total, n = sums.get((tag, end, s), (0.0, 0))
            sums[(tag, end, s)] = (total + p, n + 1)
    ranked = {}
    for (tag, end, s), (total, n) in sums.items():
        ranked.setdefault((tag, end), []).append((-(total / n), s))
    expected = sorted(
        (s, round(-neg, 9), text(end), tag) for (tag, end), rows in ranked.items() for neg, s in sorted(rows)[:3]
    )
    assert got == expected


def test_late_ticks_are_counted_per_batch(spark, source):
    """One tick of the third batch comes too late for all its windows of a minute, but not for all longer ones."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ticks = read_stream(spark, source, "quote_ticks", max_files_per_trigger=1)
    for _ in range(2):
        wait(start_late_report(ticks, f"{out}/report", f"{out}/chk", delay=DELAY))
    got = {(r.batch, r.aggregation_type): (r.ticks, r.late_ticks, r.lost_ticks) for r in spark.read.parquet(f"{out}/report").collect()}
    latest = None
    for i, batch in enumerate(BATCHES):
        valid = [t for t, s, p in batch if s is not None and p is not None]
        for size, tag in ((60, "1"), (300, "5"), (900, "15")):
            ends = [[k * 10 + size for k in range(t // 10 - size // 10 + 1, t // 10 + 1)] for t in valid]
            passed = [[latest is not None and end <= latest - DELAY for end in own] for own in ends]
            assert got[(i, tag)] == (len(valid), sum(map(any, passed)), sum(map(all, passed)))
        latest = max([latest or 0, *valid])
    assert got[(2, "1")][2] == 1 and got[(2, "15")][2] == 0


def test_panes_hold_less_state_and_give_the_same_rows(spark, source):
    """With a delay that makes nothing late, panes give the leaderboard of a table and need far fewer state rows."""
    ticks = read_stream(spark, source, "quote_ticks", max_files_per_trigger=1)
    want = sorted(tuple(r) for r in boards.leaderboard(read_table(spark, source, "quote_ticks").where("symbol <> 'END'")).collect())
    most = {}
    for panes in (True, False):
        out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        query = jobs.start_leaderboard(ticks, f"{out}/sink", f"{out}/chk", delay="1 hour", closed_panes=panes)
        wait(query)
        got = read_result(spark, f"{out}/sink", schemas.LEADERBOARD_ROW).where("symbol <> 'END'")
        assert sorted(tuple(r) for r in got.collect()) == want
        most[panes] = max(sum(o["numRowsTotal"] for o in p["stateOperators"]) for p in query.recentProgress)
    assert most[True] * 20 < most[False]


def test_open_windows_are_read_from_the_state_of_a_stopped_stream(spark, source):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(source, "quote_ticks.parquet")
    os.rename(os.path.join(table, "part-004.parquet"), os.path.join(source, "later.parquet"))
    start = lambda: wait(jobs.start_leaderboard(read_stream(spark, source, "quote_ticks"), f"{out}/sink", f"{out}/chk", exact_lateness=True))
    start()
    latest = max(t for batch in BATCHES[:4] for t, s, p in batch if s and p is not None)
    board = boards.leaderboard(read_table(spark, source, "quote_ticks"))
    want = sorted(tuple(r) for r in board.where(F.col("timestamp") > text(latest - DELAY)).collect())
    assert sorted(tuple(r) for r in open_leaderboard(spark, f"{out}/chk").collect()) == want and want
    os.rename(os.path.join(source, "later.parquet"), os.path.join(table, "part-005.parquet"))
    start()
    published = read_result(spark, f"{out}/sink", schemas.LEADERBOARD_ROW).collect()
    assert sorted(map(tuple, published)) == sorted(map(tuple, board.collect()))


@pytest.mark.parametrize("every", [1, 600])
def test_windows_published_together_are_the_same_also_after_a_restart(spark, source, every):
    """The stream stops after three batches, before all windows that are closed by then are published."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(source, "quote_ticks.parquet")
    for name in ("part-003.parquet", "part-004.parquet"):
        os.rename(os.path.join(table, name), os.path.join(source, name))
    for names in ((), ("part-003.parquet", "part-004.parquet")):
        for name in names:
            os.rename(os.path.join(source, name), os.path.join(table, name))
        ticks = read_stream(spark, source, "quote_ticks", max_files_per_trigger=1)
        wait(jobs.start_leaderboard(ticks, f"{out}/sink", f"{out}/chk", [(60, 10, "1")], n=9, publish_every=every))
    got = [(r.timestamp, r.symbol) for r in read_result(spark, f"{out}/sink", schemas.LEADERBOARD_ROW).collect()]
    assert sorted(got) == sorted({(text(end), s) for end, s, _ in counted_pairs(60, 10)})
    # Only three batches pass a multiple of 600 seconds or are the first.
    assert len([name for name in os.listdir(f"{out}/sink") if name.startswith("batch=")]) == (5 if every == 1 else 3)


def test_kept_ticks_are_read_again_only_while_open_windows_need_them(spark, source, monkeypatch):
    """Windows are published up to second 600 and at the end; each time only the latest ticks are kept on."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reads, parquet = Counter(), DataFrameReader.parquet

    def counted(reader, *paths, **options):
        reads.update(os.path.basename(path) for path in paths)
        return parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", counted)
    ticks = read_stream(spark, source, "quote_ticks", max_files_per_trigger=1)
    wait(jobs.start_leaderboard(ticks, f"{out}/sink", f"{out}/chk", [(60, 10, "1")], n=9, publish_every=600))
    assert reads == {"batch=0": 2, "open=0": 1, "batch=1": 2, "open=1": 1, "batch=2": 1, "batch=3": 1, "batch=4": 2}
    got = [(r.timestamp, r.symbol) for r in read_result(spark, f"{out}/sink", schemas.LEADERBOARD_ROW).collect()]
    assert sorted(got) == sorted({(text(end), s) for end, s, _ in counted_pairs(60, 10)})


def test_state_has_no_more_parts_than_there_are_cores(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.sql("SELECT 1L AS message_id, TIMESTAMP'2025-06-02 00:00:00' AS publish_ts, 'broken' AS value")
    rows.write.parquet(f"{folder}/quote_messages.parquet")
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        query = jobs.start_quarantine(read_stream(spark, folder, "quote_messages"), f"{folder}/bad", f"{folder}/chk", "1 day")
        wait(query)
    parts = {o["numShufflePartitions"] for p in query.recentProgress for o in p["stateOperators"]}
    assert parts and max(parts) <= spark.sparkContext.defaultParallelism
    assert spark.read.parquet(f"{folder}/bad").count() == 1


def test_only_streams_that_publish_together_write_quick_logs(spark, source):
    ticks = read_stream(spark, source, "quote_ticks")
    manager = "spark.sql.streaming.checkpointFileManagerClass"
    assert manager not in jobs._batch_settings(ticks, 1)
    assert jobs._batch_settings(ticks, 600)[manager].endswith("FileSystemBasedCheckpointFileManager")
