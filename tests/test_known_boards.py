"""Boards of a few quotes whose results are known, read from text files; and jobs that keep tables.

The quotes are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickboard import schemas
from tickboard.operators import quotes
from tickboard.plans import boards, jobs
from tickboard.session import settings
from tickboard.sources.sinks import read_latest
from tickboard.sources.tables import read_stream
from tickboard.sources.text import read_text_lines
from tickboard.streaming import jobs as stream_jobs
from tickboard.streaming.queries import wait

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
NUMBERS = [("XOM", 57), ("IBM", 58), ("ABN", 50), ("IBM", 50), ("ABN", 49)]
TEXTS = [("XOM", "82.47"), ("AMZN", "72.25"), ("AMZN", "36.02"), ("XOM", "70.91")]


def line(symbol, price, company="Corp Ltd") -> str:
    return json.dumps({symbol: {"quote": {"symbol": symbol, "companyName": company, "latestPrice": price}}})


def ticks_of(spark, rows):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "quotes.txt")
    with open(path, "w") as file:
        file.writelines(line(*row) + "\n" for row in rows)
    found = quotes.parse_quotes(read_text_lines(spark, path), keep=("line_no",))
    return found.select(F.lit(START).alias("ts"), "symbol", "price")


def test_top_means_of_a_text_file(spark):
    board = boards.overall_leaderboard(ticks_of(spark, NUMBERS)).collect()
    assert list(map(tuple, board)) == [("XOM", 57.0), ("IBM", 54.0), ("ABN", 49.5)]


def test_top_price_of_a_text_file(spark):
    assert [tuple(r)[:2] for r in boards.top_price(ticks_of(spark, NUMBERS)).collect()] == [("IBM", 58.0)]


@pytest.mark.parametrize("size, windows", [(60, 6), (300, 30), (900, 90)])
def test_every_window_of_one_instant_has_the_same_means(spark, size, windows):
    board = boards.single_leaderboard(ticks_of(spark, TEXTS), size, 10, "x", price_scale=None)
    assert Counter((r.symbol, r.average) for r in board.collect()) == {("XOM", 76.69): windows, ("AMZN", 54.135000000000005): windows}


def test_split_files_are_imported_by_line(spark):
    """Faulty lines keep their numbers however the files are split for reading."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{out}/texts")
    want_bad, want_good = set(), Counter()
    for name in ("a", "b"):
        with open(f"{out}/texts/{name}.txt", "w", newline="") as file:
            for i in range(1, 3001):
                if i % 97 == 0:
                    file.write("no json  \r\n")
                    want_bad.add((f"{name}.txt", i, "no json  \r"))
                else:
                    file.write(line(f"S{i % 7}", i) + "\n" if i % 11 else "\n")
                    want_good[f"S{i % 7}"] += i % 11 > 0
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "0"}):
        lines = read_text_lines(spark, f"{out}/texts")
        assert lines.rdd.getNumPartitions() > 8
        jobs.text_import_job(lines, f"{out}/quotes", f"{out}/bad")
    bad = spark.read.parquet(f"{out}/bad").collect()
    assert {(os.path.basename(r.source_file), r.line_no, r.value) for r in bad} == want_bad and len(bad) == len(want_bad)
    imported = spark.read.parquet(f"{out}/quotes")
    assert Counter(r.symbol for r in imported.collect()) == want_good
    assert imported.where("line_no <> cast(price as int)").count() == 0


def test_days_of_a_table_are_replaced(spark):
    """Running days again leaves every row once, and a day that has no rows any more is emptied."""
    table = f"days_{uuid.uuid4().hex[:12]}"
    rows = [(i, START + dt.timedelta(hours=i), "ABC"[i % 3], float(i), START) for i in range(15, 40)]
    ticks = spark.createDataFrame(rows, schemas.TICKS)
    days = jobs.window_days(ticks)
    assert days == [START.date(), START.date() + dt.timedelta(days=1)]
    held = lambda: sorted(map(tuple, spark.table(table).select("symbol", "average", "timestamp", "aggregation_type").collect()))
    jobs.leaderboard_backfill_job(ticks.where("tick_id < 20"), table, days)
    for _ in range(2):
        jobs.leaderboard_backfill_job(ticks, table, days)
        assert held() == sorted(map(tuple, boards.leaderboard(ticks).collect()))
    first = ticks.where("tick_id < 23")
    jobs.leaderboard_backfill_job(first, table, days[1:])
    assert {r[2][:10] for r in held()} == {"2024-01-01"}


def test_all_days_at_once_are_as_a_run_at_the_end_of_each(spark):
    """Made-up ticks around midnight, some received before it and some after."""
    midnight = dt.datetime(2025, 6, 3, tzinfo=dt.timezone.utc)
    after = lambda s: midnight + dt.timedelta(seconds=s)
    times = [(-700, -690), (-700, 5), (-5, -1), (-5, 0), (-5, 90_000), (20, 30), (20, 86_399), (20, 86_400)]
    ticks = spark.createDataFrame([(i, after(ts), f"S{i}", 1.0, after(got)) for i, (ts, got) in enumerate(times)], schemas.TICKS)
    tables = [f"days_{uuid.uuid4().hex}" for _ in range(2)]
    days = jobs.window_days(ticks)
    jobs.leaderboard_backfill_job(ticks, tables[0], days, by_midnight=True)
    for day in days:
        end = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
        jobs.leaderboard_backfill_job(ticks.where(F.col("received_ts") < F.lit(end)), tables[1], [day])
    together, apart = (sorted(map(tuple, spark.table(t).select("day", "symbol", "average", "timestamp", "aggregation_type").collect())) for t in tables)
    assert together == apart and len({r[0] for r in apart}) == 2


def test_newest_quotes_do_not_depend_on_arrival(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = lambda s: START + dt.timedelta(seconds=s)
    inputs = [[(1, at(50), line("A", 5)), (2, at(50), line("A", 4, None)), (3, at(1), line("B", 1))], [(4, at(9), line("A", 9)), (1, at(50), line("A", 5)), (5, at(2), "{}"), (6, at(3), line("B", 2))]]
    for rows in inputs:
        spark.createDataFrame(rows, schemas.MESSAGES).write.mode("append").parquet(f"{out}/quote_messages.parquet")
        wait(stream_jobs.start_latest_quotes(read_stream(spark, out, "quote_messages"), f"{out}/latest", f"{out}/chk"))
    got = sorted(map(tuple, read_latest(spark, f"{out}/latest").collect()))
    naive = lambda s: at(s).replace(tzinfo=None)
    assert got == [("A", naive(50), 4.0, None), ("B", naive(3), 2.0, "Corp Ltd")]
