"""Only means that may reach a leaderboard are worked out in full. Ticks are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tickboard import schemas
from tickboard.operators.leaders import leading_spans
from tickboard.operators.windows import pane_sums, tagged_windows, window_spans
from tickboard.plans import boards
from tickboard.session import settings

START = dt.datetime(2025, 6, 2, 5, 30, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def ticks(spark):
    """An hour around the end of a block of windows: 400 symbols, some ticks late, some means equal, some negative."""
    rng = random.Random(5)
    rows = []
    for i in range(12_000):
        ts = START + dt.timedelta(seconds=rng.randrange(3600))
        late = dt.timedelta(seconds=rng.choice([0, 0, 0, 40, 700]))
        rows.append((i, ts, f"S{rng.randrange(400)}", float(rng.randrange(-3, 60)), ts + late))
    return spark.createDataFrame(rows, schemas.TICKS).cache()


@pytest.mark.parametrize("published_after", [None, 10])
@pytest.mark.parametrize("horizons", [boards.HORIZONS, [(90, 60, "a"), (30_000, 7_500, "b")]])
def test_leading_spans_rank_as_all_means_do(ticks, horizons, published_after):
    panes = pane_sums(ticks, 10 if horizons is boards.HORIZONS else 30, 4, published_after)
    rows = lambda best: sorted(tuple(r) for r in boards.rank_means(tagged_windows(panes, horizons, 4, best)).drop("window").collect())
    assert rows(3) == rows(None) and rows(3)


def test_few_spans_are_left_of_many_symbols(ticks):
    panes = pane_sums(ticks, 10, 4)
    assert leading_spans(panes, boards.HORIZONS, 4, 3).count() * 2 < window_spans(panes, boards.HORIZONS).count()


def test_corrections_come_from_one_pane_aggregate(ticks):
    """Both boards of a correction share the ticks' one aggregate, and give what each board alone gives."""
    found = {tuple(r)[:3] for r in boards.leaderboard_corrections(ticks).collect()}
    board = lambda after: {(r.aggregation_type, r.timestamp, r.symbol): r.average for r in boards.rank_means(tagged_windows(pane_sums(ticks, 10, 4, after), boards.HORIZONS, 4)).select(F.col("aggregation_type"), "timestamp", "symbol", "average").collect()}
    full, live = board(None), board(10)
    assert found == {key for key in full.keys() | live.keys() if full.get(key) != live.get(key)} and found


def test_ticks_are_dealt_out_once(ticks):
    """One exchange takes the ticks to the means of their symbols, another one the few leading means to their windows."""
    exchanges = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert exchanges(boards.leaderboard(ticks)) == 2
    assert exchanges(boards.tagged_means(ticks)) == 1


def test_all_means_sort_each_pane_once(spark, ticks):
    """A task that works out sums holds one row per pane, however many windows and horizons the pane is in."""

    def below(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from below(plan.children().apply(i))

    panes = ticks.select("symbol", F.floor(F.unix_seconds("ts") / 10)).distinct().count()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        run = boards.tagged_means(ticks)._jdf.queryExecution()
        assert run.toRdd().count() > 0
        sort = next(node for node in below(run.executedPlan()) if node.nodeName() == "Sort")
        rows = next(node for node in below(sort) if node.nodeName() == "Generate")
    assert rows.metrics().apply("numOutputRows").value() == panes


def test_late_and_fine_panes_count_in_the_right_windows(spark):
    """Sums of panes shorter than any step between windows, some of them late, as added up one by one."""
    rng = random.Random(8)
    start = int(START.timestamp())
    rows = []
    for _ in range(400):
        pane = start + 5 * rng.randrange(500)
        rows.append((f"S{rng.randrange(3)}", pane, pane + rng.choice([5, 5, 5, 30, 65, 200, 1000]), rng.randrange(-9, 99), 1))
    horizons = [(60, 10, "a"), (300, 20, "b")]
    want = {}
    for symbol, pane, first_end, units, _ in rows:
        for size, slide, tag in horizons:
            for number in range((pane - size) // slide + 1, pane // slide + 1):
                if number * slide + size >= first_end:
                    total, count = want.get((tag, symbol, number), (0, 0))
                    want[tag, symbol, number] = total + units, count + 1
    spans = window_spans(spark.createDataFrame(rows, "symbol string, pane_start long, first_end long, _sum long, _count long"), horizons).collect()
    found = [((r.aggregation_type, r.symbol, number), (r._sum, r._count)) for r in spans for number in range(r.number, r.next)]
    assert dict(found) == want and len(found) == len(want)
