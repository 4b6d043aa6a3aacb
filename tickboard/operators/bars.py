"""Opening, highest, lowest and closing prices, and day-to-day changes of the closing price.

The first and last tick of a period go by event time, not by arrival; equal times are told apart
by ``tick_id``. All of it aggregates before the shuffle, so a busy symbol ships one row per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions.timefmt import utc_day
from tickboard.operators.ranking import top_n


def price_bars(ticks: DataFrame, size: int = 300) -> DataFrame:
    """window, symbol, open, high, low, close, ticks per tumbling window of ``size`` seconds."""
    moment = F.struct("ts", "tick_id")
    return ticks.groupBy(F.window("ts", f"{int(size)} seconds").alias("window"), "symbol").agg(
        F.min_by("price", moment).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", moment).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )


def daily_movers(ticks: DataFrame, n: int = 3) -> DataFrame:
    """day, symbol, previous_close, close, change: the ``n`` best changes of each UTC day.

    A symbol's previous close is that of the last earlier day on which it traded. Days without
    one, or with one of 0 or less, are left out. Ties go to the smallest symbol.
    """
    closes = ticks.groupBy(utc_day(F.col("ts")).alias("day"), "symbol").agg(
        F.max_by("price", F.struct("ts", "tick_id")).alias("close")
    )
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    moved = closes.withColumn("previous_close", before).where("previous_close > 0")
    moved = moved.withColumn("ratio", F.col("close") / F.col("previous_close"))
    return top_n(moved, n, by=("day",), score="ratio").select(
        "day", "symbol", "previous_close", "close", (F.col("ratio") - 1).alias("change")
    )
