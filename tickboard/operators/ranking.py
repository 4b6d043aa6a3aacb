"""Top-n ranking, highest tick per window, and stamping result rows.

Ranking is by value descending, ties by symbol in ascending binary order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions.timefmt import window_end_text


def top_n(
    df: DataFrame,
    n: int = 3,
    by: Sequence[str] = ("window",),
    score: str = "average",
    name: str = "symbol",
) -> DataFrame:
    """Keep the ``n`` rows with the highest ``score`` per ``by`` group; fewer if fewer rows.

    Bounded input uses ``row_number`` with a filter, which the planner runs as a
    group limit on both sides of the exchange. A stream, where ``row_number`` is
    not allowed, keeps a sorted list per group that holds one entry per name,
    and emits each group once, when the watermark closes it.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    by = list(by)
    if not df.isStreaming:
        order = Window.partitionBy(*by).orderBy(F.col(score).desc(), F.col(name).asc())
        return (
            df.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") <= n)
            .drop("_rank")
        )
    others = [c for c in df.columns if c not in by and c not in (score, name)]
    entry = F.struct(
        F.negative(F.col(score)).alias("_neg"), F.col(name).alias(name), F.col(score).alias(score),
        *[F.col(c) for c in others],
    )
    ranked = df.groupBy(*by).agg(F.slice(F.sort_array(F.collect_list(entry)), 1, n).alias("_top"))
    return ranked.select(*by, F.explode("_top").alias("_t")).select(
        *by, "_t." + name, "_t." + score, *["_t." + c for c in others]
    )


def top_tick(ticks: DataFrame, size: int = 300) -> DataFrame:
    """window, symbol, price: the highest-priced tick per tumbling window of ``size`` seconds.

    No averaging; equal prices go to the smallest symbol. Bounded input first
    takes each symbol's highest price per window with a hash aggregate, so the
    arg-max only sorts one row per symbol and window.
    """
    window = F.window("ts", f"{int(size)} seconds").alias("window")
    if not ticks.isStreaming:
        ticks = ticks.groupBy(window, "symbol").agg(F.max("price").alias("price"))
        window = F.col("window")
    best = ticks.groupBy(window).agg(
        F.min(F.struct(F.negative(F.col("price")).alias("neg"), F.col("symbol"))).alias("_best")
    )
    return best.select(
        "window",
        F.col("_best.symbol").alias("symbol"),
        F.negative(F.col("_best.neg")).alias("price"),
    )


def top_tick_with_ties(ticks: DataFrame, size: int = 300) -> DataFrame:
    """window, symbol, price, tied_symbols: as ``top_tick``, with how many symbols share the price."""
    window = F.window("ts", f"{int(size)} seconds").alias("window")
    highest = ticks.groupBy(window, "symbol").agg(F.max("price").alias("price"))
    level = highest.groupBy("window", "price").agg(
        F.min("symbol").alias("symbol"), F.count(F.lit(1)).alias("tied_symbols")
    )
    best = level.groupBy("window").agg(F.max(F.struct("price", "symbol", "tied_symbols")).alias("_best"))
    return best.select("window", "_best.*")


def stamp(df: DataFrame, tag: str | None = None) -> DataFrame:
    """Add ``timestamp``, the window end as UTC text, and the ``aggregation_type`` tag."""
    out = df.withColumn("timestamp", window_end_text(F.col("window")))
    if tag is not None:
        out = out.withColumn("aggregation_type", F.lit(str(tag)))
    return out


def leaderboard_rows(ranked: DataFrame) -> DataFrame:
    """symbol, average, timestamp, aggregation_type from stamped, ranked means."""
    return ranked.select("symbol", "average", "timestamp", "aggregation_type")


def top_price_rows(best: DataFrame) -> DataFrame:
    """symbol, price, timestamp, aggregation_type from stamped top ticks."""
    return best.select("symbol", "price", "timestamp", "aggregation_type")
