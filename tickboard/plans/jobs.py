"""Batch jobs: read landed data, write results and set-aside rows to tables.

Each job takes DataFrames and target folders, so it runs the same on any
storage. The ``*_run`` functions read the landed tables of a folder, run the job
into a fresh folder under the session's working folder, and return the main
output read back from the table it wrote.
"""

import uuid
from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard import schemas
from tickboard.functions.timefmt import utc_day
from tickboard.operators import feed, quotes, responses
from tickboard.operators.bars import daily_movers
from tickboard.operators.listing import with_instrument
from tickboard.operators.publish import encode_quotes
from tickboard.operators.signals import leaderboard_stays, mean_crossovers, with_usual_price
from tickboard.operators.ticks import keep_symbols, valid_ticks, watched_symbols
from tickboard.plans import boards
from tickboard.session import run_dir
from tickboard.sources import sinks
from tickboard.sources.tables import read_table


def _message_ticks(messages: DataFrame, quarantine: str | None) -> DataFrame:
    """Quotes of distinct messages as ticks, writing invalid messages to ``quarantine``."""
    distinct = quotes.distinct_messages(messages)
    if quarantine is not None:
        sinks.append(quotes.invalid_messages(distinct), quarantine)
    return quotes.quotes_to_ticks(quotes.parse_quotes(distinct), "publish_ts")


def leaderboard_batch_job(messages: DataFrame, leaderboard: str, quarantine: str) -> None:
    """Messages → quotes → 1-, 5- and 15-minute top-3 mean rows appended to ``leaderboard``."""
    sinks.append(boards.leaderboard(_message_ticks(messages, quarantine)), leaderboard)


def top_price_batch_job(messages: DataFrame, top_price: str, quarantine: str) -> None:
    """Messages → quotes → highest quote per 5-minute window appended to ``top_price``."""
    sinks.append(boards.top_price(_message_ticks(messages, quarantine)), top_price)


def watchlist_leaderboard_job(
    messages: DataFrame, instruments: DataFrame, leaderboard: str, quarantine: str | None = None
) -> None:
    """The leaderboard job on allow-listed symbols only."""
    ticks = keep_symbols(_message_ticks(messages, quarantine), watched_symbols(instruments))
    sinks.append(boards.leaderboard(ticks), leaderboard)


def tick_landing_job(messages: DataFrame, ticks: str, quarantine: str) -> None:
    """Messages → (message_id, ts, symbol, price) appended to ``ticks``, by UTC day of ``ts``.

    Only messages that the tables do not hold yet are added, so later inputs may
    repeat old messages, and a rerun, also after a stop, leaves every row once.
    Copies share their publish time, so only the days of the input are looked up.
    """
    distinct = quotes.distinct_messages(messages)
    days = quotes.publish_days(messages)
    found = quotes.parse_quotes(distinct).select(
        "message_id", F.col("publish_ts").alias("ts"), "symbol", "price"
    )
    sinks.append_new(found.withColumn("day", utc_day(F.col("ts"))), ticks, "message_id", days)
    bad = quotes.invalid_messages(distinct).withColumn("day", utc_day(F.col("publish_ts")))
    sinks.append_new(bad, quarantine, "message_id", days)


def quote_quarantine_job(messages: DataFrame, ticks: str, quarantine: str) -> None:
    """Validate messages: bad ones go to ``quarantine``, valid quotes on to ``ticks``."""
    tick_landing_job(messages, ticks, quarantine)


def overall_leaderboard_job(lines: DataFrame, result: str, rejects: str) -> None:
    """Envelope text lines → top 3 symbols by mean price over all of it.

    ``lines`` has source_file, line_no and value. Invalid lines, or lines with a
    dropped quote, are set aside with file, line number and reason.
    """
    keep = ("source_file", "line_no")
    sinks.append(quotes.invalid_messages(lines, keep=keep), rejects)
    ticks = quotes.parse_quotes(lines, keep=keep).select("symbol", "price")
    sinks.replace(boards.overall_leaderboard(ticks), result)


def text_import_job(lines: DataFrame, quote_table: str, rejects: str) -> None:
    """Envelope text lines → quotes with file and line number, and every faulty line with a reason.

    ``lines`` has source_file, line_no and value. Blank lines hold nothing and are not faulty. Valid
    quotes of partly faulty lines are imported too.
    """
    keep = ("source_file", "line_no")
    written = lines.where(F.col("value").rlike(r"\S"))
    sinks.append(quotes.parse_quotes(written, keep=keep), quote_table)
    sinks.append(quotes.invalid_messages(written, keep=keep), rejects)


def leaderboard_backfill_job(ticks: DataFrame, table: str, days: Collection[date], by_midnight: bool = False) -> None:
    """The leaderboard rows of all windows that end on the given UTC days, replacing those in ``table``.

    A window may reach back into the day before; an end at midnight belongs to the new day. With
    ``by_midnight``, each day gets the rows that a run at its end would have given it: only ticks received
    before the midnight that ends the day count. All days take one pass over the ticks.
    """
    longest = max(size for size, _, _ in boards.HORIZONS)
    seconds = F.unix_seconds("ts")
    first = lambda day: (day - date(1970, 1, 1)).days * 86_400
    near = reduce(Column.__or__, [seconds.between(first(day) - longest, first(day) + 86_400) for day in days])
    passed = None
    if by_midnight:
        # A tick received on some day is too late for all windows that end before that day.
        near &= F.col("received_ts").isNotNull()
        passed = F.floor(F.unix_seconds("received_ts") / F.lit(86_400)) * 86_400 - 1
    rows = boards.leaderboard(ticks.where(near), passed=passed).withColumn("day", F.to_date(F.left("timestamp", F.lit(10))))
    settled = _report(rows.where(F.col("day").isin(*days)), "leaderboard-days")
    sinks.replace_days(settled, table, days)


def window_days(ticks: DataFrame) -> list[date]:
    """All UTC days on which a leaderboard window ends, in order."""
    slide = F.floor(F.unix_seconds("ts") / F.lit(10)) * 10
    ends = F.explode(F.array(*(slide + s for s in (10, max(size for size, _, _ in boards.HORIZONS)))))
    days = valid_ticks(ticks).select(ends.alias("end")).select(utc_day(F.timestamp_seconds("end")).alias("day"))
    return sorted(row[0] for row in days.distinct().collect())


def feed_landing_job(polls: DataFrame, messages: str, errors: str) -> None:
    """Poll responses → topic messages (status 200 with a JSON-object body) and failed polls."""
    sinks.append(responses.landed_messages(polls), messages)
    sinks.append(responses.failed_polls(polls), errors)


def _response_ticks(polls: DataFrame, errors: str) -> DataFrame:
    sinks.append(responses.held_back(polls), errors)
    gated = responses.gate(polls)
    return quotes.quotes_to_ticks(quotes.parse_quotes(gated, keep=("response_id", "ts")), "ts")


def feed_to_leaderboard_job(polls: DataFrame, leaderboard: str, errors: str) -> None:
    """Poll responses straight to the three-horizon leaderboard, stamped with request times."""
    sinks.append(boards.leaderboard(_response_ticks(polls, errors)), leaderboard)


def feed_to_top_price_job(polls: DataFrame, top_price: str, errors: str) -> None:
    """Poll responses to the highest-priced quote of each 5-minute window."""
    sinks.append(boards.top_price(_response_ticks(polls, errors)), top_price)


def tick_instrument_job(ticks: DataFrame, instruments: DataFrame, listed: str, unlisted: str) -> None:
    """Ticks with their instrument go to ``listed``, all others, as received, to ``unlisted``."""
    found = with_instrument(ticks, instruments)
    known = found.where("listed is not null").select("tick_id", "ts", "price", "listed.*")
    sinks.append(known.select("tick_id", "ts", "symbol", "price", "company_name", "exchange"), listed)
    sinks.append(found.where("listed is null").select("tick_id", "symbol"), unlisted)


def publish_job(ticks: DataFrame, messages: str) -> None:
    """Valid ticks → one JSON envelope per event time, appended to the message folder."""
    sinks.append(encode_quotes(valid_ticks(ticks)), messages)


# Runs over the landed tables of a folder.


def _report(df: DataFrame, name: str) -> DataFrame:
    """Writes a job's result to a table of its own and reads it back."""
    path = f"{run_dir(df.sparkSession, name)}/result"
    sinks.append(df, path)
    return sinks.read_result(df.sparkSession, path, df.schema)


def leaderboard_backfill_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every day's leaderboard from the ticks received by its end, then all days again with the late ones."""
    ticks = read_table(spark, folder, "quote_ticks")
    table = f"leaderboard_days_{uuid.uuid4().hex[:12]}"
    days = window_days(ticks)
    if days:
        leaderboard_backfill_job(ticks, table, days, by_midnight=True)
        leaderboard_backfill_job(ticks, table, days)
        return spark.table(table).select("day", "symbol", "average", "timestamp", "aggregation_type")
    return boards.leaderboard(ticks).select(F.lit(None).cast("date").alias("day"), "*")


def bad_ticks_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks far off their symbol's usual price that day; all other valid ones go to a clean tick table."""
    out = run_dir(spark, "bad-ticks")
    ticks = valid_ticks(read_table(spark, folder, "quote_ticks"))
    sinks.append(with_usual_price(ticks), f"{out}/ticks", ["far_off"])
    return spark.read.parquet(f"{out}/ticks").where(F.col("far_off").cast("boolean")).select("tick_id", "ts", "symbol", "price", "median_price")


def leaderboard_stays_run(spark: SparkSession, folder: str) -> DataFrame:
    ranked = boards.rank_means(boards.tagged_means(read_table(spark, folder, "quote_ticks"), best=boards.TOP_N))
    return _report(leaderboard_stays(ranked, {tag: slide for _, slide, tag in boards.HORIZONS}), "leaderboard-stays")


def mean_crossovers_run(spark: SparkSession, folder: str) -> DataFrame:
    found = mean_crossovers(valid_ticks(read_table(spark, folder, "quote_ticks")))
    return _report(found.withColumnsRenamed({"short_mean": "mean_1m", "long_mean": "mean_15m"}), "mean-crossovers")


def leaderboard_correction_run(spark: SparkSession, folder: str) -> DataFrame:
    return _report(boards.leaderboard_corrections(read_table(spark, folder, "quote_ticks")), "corrections")


def daily_movers_run(spark: SparkSession, folder: str) -> DataFrame:
    return _report(daily_movers(valid_ticks(read_table(spark, folder, "quote_ticks"))), "daily-movers")


def feed_outage_run(spark: SparkSession, folder: str) -> DataFrame:
    return _report(feed.outages(read_table(spark, folder, "poll_responses")), "feed-outages")


def feed_coverage_run(spark: SparkSession, folder: str) -> DataFrame:
    return _report(feed.coverage(read_table(spark, folder, "poll_responses")), "feed-coverage")


def tick_instrument_run(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "tick-instruments")
    tick_instrument_job(
        read_table(spark, folder, "quote_ticks"),
        read_table(spark, folder, "instruments"),
        f"{out}/listed",
        f"{out}/unlisted",
    )
    return spark.read.parquet(f"{out}/listed")


def publish_run(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "publish")
    publish_job(read_table(spark, folder, "quote_ticks"), f"{out}/messages")
    return spark.read.parquet(f"{out}/messages")


def leaderboard_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "leaderboard-batch")
    leaderboard_batch_job(
        read_table(spark, folder, "quote_messages"), f"{out}/leaderboard", f"{out}/quarantine"
    )
    return sinks.read_result(spark, f"{out}/leaderboard", schemas.LEADERBOARD_ROW)


def top_price_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "top-price-batch")
    top_price_batch_job(
        read_table(spark, folder, "quote_messages"), f"{out}/top_price", f"{out}/quarantine"
    )
    return sinks.read_result(spark, f"{out}/top_price", schemas.TOP_PRICE_ROW)


def watchlist_leaderboard_run(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "watchlist-leaderboard")
    watchlist_leaderboard_job(
        read_table(spark, folder, "quote_messages"),
        read_table(spark, folder, "instruments"),
        f"{out}/leaderboard",
    )
    return sinks.read_result(spark, f"{out}/leaderboard", schemas.LEADERBOARD_ROW)


def tick_landing_run(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "tick-landing")
    messages = read_table(spark, folder, "quote_messages")
    tick_landing_job(messages, f"{out}/ticks", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ticks").select("ts", "symbol", "price")


def quote_quarantine_run(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "quote-quarantine")
    quote_quarantine_job(
        read_table(spark, folder, "quote_messages"), f"{out}/ticks", f"{out}/quarantine"
    )
    return sinks.read_result(spark, f"{out}/quarantine", schemas.QUARANTINE_ROW)


def overall_leaderboard_run(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "overall-leaderboard")
    overall_leaderboard_job(
        read_table(spark, folder, "envelope_lines"), f"{out}/result", f"{out}/rejects"
    )
    return sinks.read_result(spark, f"{out}/result", schemas.MEAN_ROW)


def feed_landing_run(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "feed-landing")
    feed_landing_job(read_table(spark, folder, "poll_responses"), f"{out}/messages", f"{out}/errors")
    return spark.read.parquet(f"{out}/messages").select("response_id", "ts", "value")


def feed_to_leaderboard_run(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "feed-leaderboard")
    feed_to_leaderboard_job(
        read_table(spark, folder, "poll_responses"), f"{out}/leaderboard", f"{out}/errors"
    )
    return sinks.read_result(spark, f"{out}/leaderboard", schemas.LEADERBOARD_ROW)


def feed_to_top_price_run(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "feed-top-price")
    feed_to_top_price_job(
        read_table(spark, folder, "poll_responses"), f"{out}/top_price", f"{out}/errors"
    )
    return sinks.read_result(spark, f"{out}/top_price", schemas.TOP_PRICE_ROW)
