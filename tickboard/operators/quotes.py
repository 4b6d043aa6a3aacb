"""Flattening quote envelopes into quotes, and setting invalid messages aside."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.functions.envelopes import decode_envelopes, first_fault, message_fault
from tickboard.functions.timefmt import utc_day

_ENTRIES = "_entries"


def distinct_messages(
    messages: DataFrame, key: str = "message_id", event_time: str = "publish_ts"
) -> DataFrame:
    """One row per message id; delivery is at least once, so copies are dropped.

    On a stream the state is bounded by the watermark already set on
    ``event_time``; copies share the event time of their original.
    """
    if messages.isStreaming:
        return messages.dropDuplicatesWithinWatermark([key])
    return messages.dropDuplicates([key])


def publish_days(messages: DataFrame) -> list[date | None]:
    """The UTC days on which the messages were published."""
    return [row[0] for row in messages.select(utc_day(F.col("publish_ts"))).distinct().collect()]


def _with_entries(messages: DataFrame, value: str) -> DataFrame:
    return decode_envelopes(messages, value, _ENTRIES)


def parse_quotes(
    messages: DataFrame,
    keep: Sequence[str] = ("message_id", "publish_ts"),
    value: str = "value",
    on_error: str = "drop",
) -> DataFrame:
    """One row per valid quote: the ``keep`` columns, symbol, company_name, price.

    A message yields nothing when it is null, not a strict JSON object, or holds
    an entry that is not an object. A quote is dropped when its ``quote``,
    symbol or latestPrice is missing or null, or the price is not a finite
    number. With ``on_error='fail'`` any such fault fails the job instead.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    df = _with_entries(messages, value)
    entries = F.col(_ENTRIES)
    if on_error == "fail":
        fault = first_fault(F.col(value), entries)
        usable = F.when(fault.isNull(), entries).otherwise(
            F.raise_error(F.concat(F.lit("invalid quote message: "), fault))
        )
    else:
        usable = F.when(message_fault(F.col(value), entries).isNull(), entries)
    # Selecting through explode, not filtering first: a filter would be pushed
    # below the decoding projections and repeat the JSON parse for each use.
    quotes = df.select(*keep, F.explode(usable).alias("q")).where(F.col("q.fault").isNull())
    return quotes.select(
        *keep,
        F.col("q.symbol").alias("symbol"),
        F.col("q.company_name").alias("company_name"),
        F.col("q.price").alias("price"),
    )


def invalid_messages(
    messages: DataFrame,
    keep: Sequence[str] = ("message_id", "publish_ts"),
    value: str = "value",
) -> DataFrame:
    """Messages that are invalid or hold a dropped quote, with the first fault as reason.

    The value is returned unchanged. A message that yields all of its entries,
    including ``{}``, is absent.
    """
    df = _with_entries(messages, value)
    reason = first_fault(F.col(value), F.col(_ENTRIES))
    # One row when there is a reason, none otherwise, without a pushed-down filter.
    return df.select(*keep, F.col(value), F.explode(F.array_compact(F.array(reason))).alias("reason"))


def quotes_to_ticks(quotes: DataFrame, ts: str) -> DataFrame:
    """Quotes as ticks: event time, symbol and price; the company is dropped."""
    return quotes.select(F.col(ts).alias("ts"), "symbol", "price")
