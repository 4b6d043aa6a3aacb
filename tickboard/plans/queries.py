"""Batch queries over the landed tables in a folder.

Each function takes a session and the folder holding the tables, and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.operators import quotes
from tickboard.operators.ticks import keep_symbols, watched_symbols
from tickboard.plans import boards
from tickboard.sources.tables import read_table


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_ticks")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.distinct_messages(read_table(spark, folder, "quote_messages"))


def _watched(spark: SparkSession, folder: str) -> DataFrame:
    return watched_symbols(read_table(spark, folder, "instruments"))


# Means and leaderboards over quote_ticks.


def mean_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per symbol over all valid ticks."""
    return boards.means(_ticks(spark, folder))


def leaderboard_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The three symbols with the highest mean price over all valid ticks."""
    return boards.overall_leaderboard(_ticks(spark, folder))


def hopping_mean_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per symbol in 1-minute windows every 10 seconds."""
    return boards.hopping_means(_ticks(spark, folder), 60, 10)


def hopping_mean_5m(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per symbol in 5-minute windows every 10 seconds."""
    return boards.hopping_means(_ticks(spark, folder), 300, 10)


def hopping_mean_15m(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per symbol in 15-minute windows every 10 seconds."""
    return boards.hopping_means(_ticks(spark, folder), 900, 10)


def hopping_mean_90s_every_60s(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per symbol in 90-second windows every 60 seconds (size not a slide multiple)."""
    return boards.hopping_means(_ticks(spark, folder), 90, 60)


def hopping_means_all(spark: SparkSession, folder: str) -> DataFrame:
    """Unranked means of all three horizons in one tagged result."""
    return boards.all_means(_ticks(spark, folder))


def leaderboard_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 mean prices per 1-minute window, every 10 seconds."""
    return boards.single_leaderboard(_ticks(spark, folder), 60, 10, "1")


def leaderboard_5m(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 mean prices per 5-minute window, every 10 seconds."""
    return boards.single_leaderboard(_ticks(spark, folder), 300, 10, "5")


def leaderboard_15m(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 mean prices per 15-minute window, every 10 seconds."""
    return boards.single_leaderboard(_ticks(spark, folder), 900, 10, "15")


def leaderboard_all(spark: SparkSession, folder: str) -> DataFrame:
    """The 1-, 5- and 15-minute leaderboards in one tagged result."""
    return boards.leaderboard(_ticks(spark, folder))


def leaderboard_top1_1m(spark: SparkSession, folder: str) -> DataFrame:
    """The single best mean price per 1-minute window, every 10 seconds."""
    return boards.single_leaderboard(_ticks(spark, folder), 60, 10, "1", n=1)


def leaderboard_top5_3m(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 mean prices per 3-minute window every 30 seconds, tagged '3'."""
    return boards.single_leaderboard(_ticks(spark, folder), 180, 30, "3", n=5)


def top_price_5m(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-priced tick per 5-minute tumbling window."""
    return boards.top_price(_ticks(spark, folder))


def watchlist_top_price(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-priced allow-listed tick per 5-minute tumbling window."""
    ticks = keep_symbols(_ticks(spark, folder), _watched(spark, folder))
    return boards.top_price(ticks)


def leaderboard_appearances_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard places per symbol, horizon and UTC day."""
    return boards.leaderboard_appearances(_ticks(spark, folder))


def top_price_wins_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Top-price windows won per symbol and UTC day, with the highest winning price."""
    return boards.top_price_wins(_ticks(spark, folder))


def price_bars_5m(spark: SparkSession, folder: str) -> DataFrame:
    """Opening, highest, lowest and closing price per symbol and 5-minute window."""
    return boards.bars(_ticks(spark, folder))


def top_price_ties(spark: SparkSession, folder: str) -> DataFrame:
    """The top price of notes per 5-minute window, and how many symbols share it."""
    return boards.top_price_ties(read_table(spark, folder, "note_ticks"))


def ticks_allow_list(spark: SparkSession, folder: str) -> DataFrame:
    """Tick rows of allow-listed symbols, unchanged."""
    return keep_symbols(_ticks(spark, folder), _watched(spark, folder))


# Envelopes.


def quotes_parse(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid quote of the message table, stamped with the publish time."""
    parsed = quotes.parse_quotes(_messages(spark, folder))
    return parsed.select(
        "message_id", F.col("publish_ts").alias("ts"), "symbol", "company_name", "price"
    )


def quotes_parse_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As quotes_parse, but the job fails on the first invalid message or quote."""
    parsed = quotes.parse_quotes(_messages(spark, folder), on_error="fail")
    return parsed.select(
        "message_id", F.col("publish_ts").alias("ts"), "symbol", "company_name", "price"
    )


def invalid_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that are invalid or hold a dropped quote, with a reason."""
    return quotes.invalid_messages(_messages(spark, folder))


def text_scan_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol and price pairs from envelope text lines, with file and line number."""
    lines = read_table(spark, folder, "envelope_lines")
    return quotes.parse_quotes(lines, keep=("source_file", "line_no")).select(
        "source_file", "line_no", "symbol", "price"
    )


# Poll responses.
