"""The leaderboard and top-price results, built from tick DataFrames.

Ticks are ``ts timestamp, symbol string, price double``. The defaults are the
application's constants: 1-, 5- and 15-minute windows advancing every 10 s, top
3 by mean price, and 5-minute tumbling windows for the top price. With
``price_scale`` set, means are exact (integer unit sums); without it they are
plain double means.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.operators.bars import price_bars
from tickboard.operators.daily import appearances_daily, wins_daily
from tickboard.operators.ranking import (
    leaderboard_rows,
    stamp,
    top_n,
    top_price_rows,
    top_tick,
    top_tick_with_ties,
)
from tickboard.operators.ticks import valid_ticks
from tickboard.operators.windows import (
    common_pane,
    mean_by_symbol,
    pane_sums,
    tagged_windows,
    windowed_mean,
    windowed_means,
)

# (window size in seconds, slide in seconds, tag): the tag is the size in minutes.
HORIZONS: tuple[tuple[int, int, str], ...] = ((60, 10, "1"), (300, 10, "5"), (900, 10, "15"))
TOP_N = 3
TOP_PRICE_WINDOW = 300
# The top-price job tags its rows '1' (top one), not the window length.
TOP_PRICE_TAG = "1"
# Prices carry at most four decimals, so exact means sum units of 0.0001.
EXACT_SCALE = 4


def means(ticks: DataFrame, price_scale: int | None = EXACT_SCALE) -> DataFrame:
    """symbol, average over all valid ticks, no time window."""
    return mean_by_symbol(valid_ticks(ticks), price_scale)


def overall_leaderboard(
    ticks: DataFrame, n: int = TOP_N, price_scale: int | None = EXACT_SCALE
) -> DataFrame:
    """symbol, average of the ``n`` symbols with the highest mean over all valid ticks.

    The ranking runs on one row per symbol, so ``orderBy`` + ``limit`` is a
    bounded top-k (``TakeOrderedAndProject``), not a full sort.
    """
    return (
        means(ticks, price_scale)
        .orderBy(F.col("average").desc(), F.col("symbol").asc())
        .limit(n)
    )


def hopping_means(
    ticks: DataFrame, size: int, slide: int, price_scale: int | None = EXACT_SCALE
) -> DataFrame:
    """symbol, average, timestamp: mean per symbol and hopping window, unranked."""
    return stamp(windowed_mean(valid_ticks(ticks), size, slide, price_scale)).select(
        "symbol", "average", "timestamp"
    )


def tagged_means(
    ticks: DataFrame,
    horizons: Sequence[tuple[int, int, str]] = HORIZONS,
    price_scale: int | None = EXACT_SCALE,
    best: int | None = None,
    passed: Column | None = None,
) -> DataFrame:
    """symbol, window, average, aggregation_type for every horizon, unranked.

    With ``best``, only what a ranking of so many places needs: see ``tagged_windows``. ``passed`` as for
    ``pane_sums``.
    """
    return windowed_means(valid_ticks(ticks), horizons, price_scale, best=best, passed=passed)


def rank_means(tagged: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` per horizon and window of tagged means, keeping the window column."""
    return stamp(top_n(tagged, n, by=("aggregation_type", "window")))


def leaderboard(
    ticks: DataFrame,
    horizons: Sequence[tuple[int, int, str]] = HORIZONS,
    n: int = TOP_N,
    price_scale: int | None = EXACT_SCALE,
    passed: Column | None = None,
) -> DataFrame:
    """Leaderboard rows (symbol, average, timestamp, aggregation_type) for all horizons.

    A tick is left out of windows that end at or before second ``passed``.
    """
    return leaderboard_rows(rank_means(tagged_means(ticks, horizons, price_scale, n, passed), n))


def single_leaderboard(
    ticks: DataFrame,
    size: int,
    slide: int,
    tag: str,
    n: int = TOP_N,
    price_scale: int | None = EXACT_SCALE,
) -> DataFrame:
    """Leaderboard rows of one horizon."""
    tagged = windowed_mean(valid_ticks(ticks), size, slide, price_scale, n).withColumn(
        "aggregation_type", F.lit(str(tag))
    )
    return leaderboard_rows(rank_means(tagged, n))


def all_means(
    ticks: DataFrame,
    horizons: Sequence[tuple[int, int, str]] = HORIZONS,
    price_scale: int | None = EXACT_SCALE,
) -> DataFrame:
    """symbol, average, timestamp, aggregation_type for every horizon, unranked."""
    return stamp(tagged_means(ticks, horizons, price_scale)).select(
        "symbol", "average", "timestamp", "aggregation_type"
    )


def best_ticks(ticks: DataFrame, size: int = TOP_PRICE_WINDOW) -> DataFrame:
    """window, symbol, price: the highest valid tick per tumbling window."""
    return top_tick(valid_ticks(ticks).select("ts", "symbol", "price"), size)


def top_price(
    ticks: DataFrame, size: int = TOP_PRICE_WINDOW, tag: str = TOP_PRICE_TAG
) -> DataFrame:
    """Top-price rows (symbol, price, timestamp, aggregation_type) per tumbling window."""
    return top_price_rows(stamp(best_ticks(ticks, size), tag))


def leaderboard_appearances(
    ticks: DataFrame,
    horizons: Sequence[tuple[int, int, str]] = HORIZONS,
    n: int = TOP_N,
    price_scale: int | None = EXACT_SCALE,
) -> DataFrame:
    """day, aggregation_type, symbol, windows, best_average: leaderboard places per UTC day."""
    ranked = top_n(tagged_means(ticks, horizons, price_scale, n), n, by=("aggregation_type", "window"))
    return appearances_daily(ranked)


def top_price_wins(ticks: DataFrame, size: int = TOP_PRICE_WINDOW) -> DataFrame:
    """day, symbol, wins, top_price: top-price windows won per UTC day."""
    return wins_daily(best_ticks(ticks, size))


def top_price_ties(ticks: DataFrame, size: int = TOP_PRICE_WINDOW, tag: str = TOP_PRICE_TAG) -> DataFrame:
    """Top-price rows with tied_symbols, the number of symbols that share the highest price."""
    best = stamp(top_tick_with_ties(valid_ticks(ticks), size), tag)
    return best.select("symbol", "price", "timestamp", "aggregation_type", "tied_symbols")


def bars(ticks: DataFrame, size: int = TOP_PRICE_WINDOW) -> DataFrame:
    """symbol, timestamp, open, high, low, close, ticks per tumbling window."""
    return stamp(price_bars(valid_ticks(ticks), size)).select(
        "symbol", "timestamp", "open", "high", "low", "close", "ticks"
    )


def leaderboard_corrections(
    ticks: DataFrame,
    horizons: Sequence[tuple[int, int, str]] = HORIZONS,
    n: int = TOP_N,
    published_after: int = 10,
) -> DataFrame:
    """aggregation_type, timestamp, symbol, live_average, full_average of rows that late ticks changed.

    The live board holds what had arrived ``published_after`` seconds after each window's end, the
    full board everything. A mean is null where the symbol is not on that board.
    """
    # One pane aggregate serves both boards; on the full one every window holds its late panes too.
    pane = common_pane(horizons)
    arrived = pane_sums(valid_ticks(ticks), pane, EXACT_SCALE, published_after)
    live = tagged_windows(arrived, horizons, EXACT_SCALE, n).withColumn("board", F.lit("live"))
    everything = arrived.withColumn("first_end", F.col("pane_start") + pane)
    full = tagged_windows(everything, horizons, EXACT_SCALE, n).withColumn("board", F.lit("full"))
    ranked = top_n(full.unionByName(live), n, by=("board", "aggregation_type", "window"))
    mean_on = lambda board: F.max(F.when(F.col("board") == board, F.col("average"))).alias(f"{board}_average")
    rows = ranked.groupBy("aggregation_type", "window", "symbol").agg(mean_on("live"), mean_on("full"))
    changed = rows.where(~F.col("live_average").eqNullSafe(F.col("full_average")))
    return stamp(changed).select("aggregation_type", "timestamp", "symbol", "live_average", "full_average")
