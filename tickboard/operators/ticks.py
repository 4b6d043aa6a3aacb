"""Tick validity and the symbol allow-list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.functions.prices import is_valid_price


def valid_ticks(ticks: DataFrame, symbol: str = "symbol", price: str = "price") -> DataFrame:
    """Ticks that count: non-null symbol and a finite, non-null price (0 is valid).

    Symbols are kept exactly as stored; 'ABC', 'abc' and 'ABC ' stay distinct.
    """
    return ticks.where(F.col(symbol).isNotNull() & is_valid_price(F.col(price)))


def watched_symbols(instruments: DataFrame) -> DataFrame:
    """The allow-list: distinct symbols of instruments marked as watched."""
    return (
        instruments.where(F.col("watched") & F.col("symbol").isNotNull())
        .select("symbol")
        .distinct()
    )


def keep_symbols(ticks: DataFrame, allowed: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Rows of ``ticks`` whose symbol equals an allowed symbol exactly.

    A left-semi join keeps the tick rows unchanged and never matches nulls. The
    allow-list is small, so the planner broadcasts it from its size estimate; a
    large list falls back to a shuffled join without any code change.
    """
    keys = allowed.select(F.col("symbol").alias("_allowed_symbol"))
    return ticks.join(keys, F.col(symbol) == F.col("_allowed_symbol"), "left_semi")
