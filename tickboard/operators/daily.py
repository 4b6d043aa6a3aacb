"""Daily roll-ups of leaderboard and top-price results per UTC day of the window end."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.functions.timefmt import utc_day


def appearances_daily(ranked: DataFrame) -> DataFrame:
    """day, aggregation_type, symbol, windows, best_average from ranked windowed means.

    A window ending at midnight belongs to the new day.
    """
    return ranked.groupBy(
        utc_day(F.col("window.end")).alias("day"), "aggregation_type", "symbol"
    ).agg(F.count(F.lit(1)).alias("windows"), F.max("average").alias("best_average"))


def wins_daily(best: DataFrame) -> DataFrame:
    """day, symbol, wins, top_price from per-window top ticks."""
    return best.groupBy(utc_day(F.col("window.end")).alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("wins"), F.max("price").alias("top_price")
    )
