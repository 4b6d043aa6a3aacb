"""Provisional results of windows that a stream has begun but not yet published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickboard.operators.ranking import leaderboard_rows
from tickboard.plans import boards
from tickboard.streaming.jobs import DEFAULT_DELAY
from tickboard.streaming.panes import open_means


def open_leaderboard(
    spark: SparkSession,
    checkpoint: str,
    n: int = boards.TOP_N,
    price_scale: int | None = boards.EXACT_SCALE,
    horizons: Sequence[tuple[int, int, str]] = boards.HORIZONS,
    delay: str = DEFAULT_DELAY,
    publish_every: int = 1,
) -> DataFrame:
    """Leaderboard rows of all open windows, from the ticks that a leaderboard stream has saved.

    ``checkpoint`` is that of a query started with ``closed_panes`` and with these ``horizons``,
    this ``delay`` and this ``publish_every``. Its ticks are only read, so the query can go on from them.
    """
    return leaderboard_rows(boards.rank_means(open_means(spark, checkpoint, horizons, price_scale, delay, publish_every), n))
