"""Declared schemas of every record the library reads or writes."""

from pyspark.sql import types as T

QUOTE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("companyName", T.StringType()),
        # Text on purpose: a quoted price would silently become null as a double.
        T.StructField("latestPrice", T.StringType()),
    ]
)

# One key per ticker, each holding {"quote": {...}}.
ENVELOPE = T.MapType(T.StringType(), T.StructType([T.StructField("quote", QUOTE)]))

# The same envelope with every entry kept as raw JSON text; used to tell a strict
# JSON object apart from anything else.
RAW_ENVELOPE = T.MapType(T.StringType(), T.StringType())

TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("received_ts", T.TimestampType()),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requested_symbols", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
    ]
)

ENVELOPE_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("watched", T.BooleanType()),
        T.StructField("listed_date", T.DateType()),
    ]
)

LEADERBOARD_ROW = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("average", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("aggregation_type", T.StringType()),
    ]
)

TOP_PRICE_ROW = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("aggregation_type", T.StringType()),
    ]
)

MEAN_ROW = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("average", T.DoubleType())]
)

QUARANTINE_ROW = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
