"""Encoding ticks as JSON envelopes, one message per event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.functions.envelopes import encode_envelope


def encode_quotes(ticks: DataFrame) -> DataFrame:
    """ts, value: one envelope per distinct ``ts`` of valid ticks.

    Repeats of one (ts, symbol) appear once, with the highest price. On bounded
    input they are reduced before the per-instant grouping, so one group holds
    at most one quote per symbol. On a stream, an envelope is emitted once the
    watermark passes its ``ts``, so ticks of one instant arriving in different
    batches still end in one message.
    """
    if not ticks.isStreaming:
        # Repeats collapse in a map-side-combined aggregate first, so a
        # repeated instant ships one row per symbol, not every copy.
        ticks = ticks.groupBy("ts", "symbol").agg(F.max("price").alias("price"))
    items = F.sort_array(
        F.collect_list(F.struct(F.col("symbol"), F.negative(F.col("price")).alias("neg")))
    )
    grouped = ticks.groupBy("ts").agg(items.alias("_items"))
    first_per_symbol = F.filter(
        F.col("_items"),
        lambda x, i: (i == 0) | (F.get(F.col("_items"), i - 1)["symbol"] != x["symbol"]),
    )
    quotes = F.transform(
        first_per_symbol,
        lambda x: F.struct(x["symbol"].alias("symbol"), F.negative(x["neg"]).alias("price")),
    )
    return grouped.select("ts", encode_envelope(quotes).alias("value"))
