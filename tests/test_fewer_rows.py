"""Boards and streams expand and keep few rows, with the results of a plain ranking. Ticks are made up for the tests."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tickboard import schemas
from tickboard.plans import boards
from tickboard.sources.tables import read_stream
from tickboard.streaming import jobs
from tickboard.streaming.queries import wait

START = dt.datetime(2025, 6, 2, 23, 30, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def ticks(spark):
    """Three hours around midnight, with many equal means."""
    rng = random.Random(3)
    rows = [(i, START + dt.timedelta(seconds=rng.randrange(10_800)), f"S{rng.randrange(60)}", float(rng.randrange(1, 9)), START) for i in range(3000)]
    return spark.createDataFrame(rows, schemas.TICKS).cache()


def test_ranking_expands_few_windows(ticks):
    ticks = ticks.withColumn("symbol", F.concat("symbol", (F.col("tick_id") % 20).cast("string")))
    every, few = boards.tagged_means(ticks), boards.tagged_means(ticks, best=3)
    rows = lambda tagged: sorted(tuple(r) for r in boards.rank_means(tagged).drop("window").collect())
    assert rows(few) == rows(every)
    assert few.count() * 2 < every.count()


@pytest.mark.parametrize("start", [jobs.start_leaderboard, jobs.start_hopping_mean, lambda *a: jobs.start_top_price(*a, exact_lateness=True)])
def test_streams_keep_no_row_per_open_window(spark, ticks, start):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ticks.write.parquet(f"{out}/quote_ticks.parquet")
    query = start(read_stream(spark, out, "quote_ticks"), f"{out}/sink", f"{out}/chk")
    wait(query)
    assert all(not p["stateOperators"] for p in query.recentProgress)
    assert spark.read.parquet(f"{out}/sink").count() > 0
