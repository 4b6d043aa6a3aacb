"""Streaming jobs over tick, message, response and text-line streams.

Windowed results use a watermark on event time and append mode, so each window
is emitted once, after it closes; ticks for a window that has already closed
are dropped. Means are worked out from recent ticks kept beside the checkpoint, other results
in Spark's state; ranking runs per micro-batch on the windows that closed in it (all
symbols of a window close together), with a distributed sort. Every query writes through ``foreachBatch`` into a folder per batch id, so a restart from the
checkpoint repeats and loses no row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickboard.functions.timefmt import utc_day
from tickboard.operators import publish, quotes, responses
from tickboard.operators.ranking import leaderboard_rows, stamp, top_price_rows, top_tick
from tickboard.operators.ticks import keep_symbols, valid_ticks
from tickboard.operators.windows import (
    mean_by_symbol,
    means_by_window_end,
    windowed_means,
)
from tickboard.plans import boards
from tickboard.session import NO_EMPTY_BATCHES, QUICK_LOGS, few_states
from tickboard.sources import sinks
from tickboard.streaming.panes import means_writer, top_tick_writer

DEFAULT_DELAY = "10 seconds"

# Spark judges late rows by the previous batch's watermark, unless a query may hold only one
# stateful operator.
EXACT_LATENESS = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
# A reused exchange feeds only one of several streaming branches.
EACH_BRANCH_READS = {"spark.sql.exchange.reuse": "false"}


def _watermarked_ticks(ticks: DataFrame, delay: str | None) -> DataFrame:
    """Valid ticks with a watermark on ``ts``; ``delay=None`` keeps the watermark the stream has.

    Ticks parsed from a message stream inherit the watermark set on the publish
    time for de-duplication, and Spark allows one watermark per column lineage.
    """
    out = valid_ticks(ticks).select("ts", "symbol", "price")
    return out if delay is None else out.withWatermark("ts", delay)


def _batch_settings(ticks: DataFrame, publish_every: int) -> dict[str, str]:
    """Settings for a stream that keeps recent ticks; many small batches need light logs too."""
    return few_states(ticks.sparkSession) | NO_EMPTY_BATCHES | (QUICK_LOGS if publish_every > 1 else {})


def start_leaderboard(
    ticks: DataFrame,
    target: str,
    checkpoint: str,
    horizons: Sequence[tuple[int, int, str]] = boards.HORIZONS,
    n: int = boards.TOP_N,
    delay: str | None = DEFAULT_DELAY,
    price_scale: int | None = boards.EXACT_SCALE,
    available_now: bool = True,
    exact_lateness: bool = False,
    writer_for: Callable = sinks.batch_writer,
    closed_panes: bool = True,
    publish_every: int = 1,
) -> StreamingQuery:
    """Append top-``n`` mean rows of every horizon to one table, each window once.

    Recent ticks are kept beside the checkpoint, and a tick counts in each of its windows that is still
    open by the watermark of the batch it arrives in. Closed windows are published together whenever the
    watermark passes a multiple of ``publish_every`` seconds; many small batches then take little
    time. With ``closed_panes=False`` Spark's state holds a row per open window instead. Late ticks are then judged by the previous batch's watermark, but
    with ``exact_lateness`` as above; the stream may have no other stateful operators in that case.
    """
    rank = lambda batch: leaderboard_rows(boards.rank_means(batch, n))
    if closed_panes:
        timed = _watermarked_ticks(ticks, delay)
        write = means_writer(timed, f"{checkpoint}/panes", horizons, price_scale, writer_for(target, rank), n, publish_every)
        return sinks.start_batches(timed, write, checkpoint, available_now, _batch_settings(ticks, publish_every))
    if exact_lateness and delay is None:
        raise ValueError("exact lateness needs a delay")
    if exact_lateness and len(horizons) > 1:
        tagged = means_by_window_end(valid_ticks(ticks), horizons, delay, price_scale)
    else:
        tagged = windowed_means(_watermarked_ticks(ticks, delay), horizons, price_scale)
    return sinks.start_append(
        tagged,
        target,
        checkpoint,
        transform=rank,
        available_now=available_now,
        session_settings=EACH_BRANCH_READS | (EXACT_LATENESS if exact_lateness else {}),
        writer_for=writer_for,
    )


def start_hopping_mean(
    ticks: DataFrame,
    target: str,
    checkpoint: str,
    size: int = 60,
    slide: int = 10,
    delay: str | None = DEFAULT_DELAY,
    price_scale: int | None = boards.EXACT_SCALE,
    available_now: bool = True,
) -> StreamingQuery:
    """Append symbol, average, timestamp per hopping window, each window once."""
    timed = _watermarked_ticks(ticks, delay)
    write = sinks.batch_writer(target, lambda batch: stamp(batch).select("symbol", "average", "timestamp"))
    writer = means_writer(timed, f"{checkpoint}/panes", [(size, slide, str(size))], price_scale, write)
    return sinks.start_batches(timed, writer, checkpoint, available_now, few_states(ticks.sparkSession) | NO_EMPTY_BATCHES)


def start_top_price(
    ticks: DataFrame,
    target: str,
    checkpoint: str,
    size: int = boards.TOP_PRICE_WINDOW,
    tag: str = boards.TOP_PRICE_TAG,
    delay: str | None = DEFAULT_DELAY,
    available_now: bool = True,
    exact_lateness: bool = False,
    writer_for: Callable = sinks.batch_writer,
    publish_every: int = 1,
) -> StreamingQuery:
    """Append the highest-priced tick per tumbling window, each window once.

    Spark's state judges late ticks by the previous batch's watermark. With ``exact_lateness`` a tick
    counts if its window is still open by the watermark of the batch it arrives in; recent ticks
    are then kept beside the checkpoint, and ``publish_every`` is as for ``start_leaderboard``.
    """
    timed = _watermarked_ticks(ticks, delay)
    rows = lambda batch: top_price_rows(stamp(batch, tag))
    if exact_lateness:
        write = top_tick_writer(timed, f"{checkpoint}/panes", size, writer_for(target, rows), publish_every)
        return sinks.start_batches(timed, write, checkpoint, available_now, _batch_settings(ticks, publish_every))
    return sinks.start_append(
        top_tick(timed, size),
        target,
        checkpoint,
        transform=rows,
        available_now=available_now,
        session_settings=few_states(ticks.sparkSession),
        writer_for=writer_for,
    )


def message_quotes(messages: DataFrame, delay: str) -> DataFrame:
    """Distinct messages of a stream, watermarked on publish time."""
    return quotes.distinct_messages(messages.withWatermark("publish_ts", delay))


def start_quarantine(
    messages: DataFrame, target: str, checkpoint: str, delay: str, available_now: bool = True
) -> StreamingQuery:
    """Append invalid messages of a stream, each message id once, with a reason."""
    bad = quotes.invalid_messages(message_quotes(messages, delay))
    return sinks.start_append(
        bad,
        target,
        checkpoint,
        available_now=available_now,
        session_settings=few_states(messages.sparkSession) | NO_EMPTY_BATCHES,
    )


def message_ticks(messages: DataFrame, delay: str) -> DataFrame:
    """Valid quotes of a message stream as ticks stamped with the publish time."""
    parsed = quotes.parse_quotes(message_quotes(messages, delay))
    return quotes.quotes_to_ticks(parsed, "publish_ts")


def start_quotes(
    messages: DataFrame, target: str, checkpoint: str, delay: str, available_now: bool = True
) -> StreamingQuery:
    """Append the valid quotes of a message stream as they arrive."""
    parsed = quotes.parse_quotes(message_quotes(messages, delay)).select(
        "message_id", F.col("publish_ts").alias("ts"), "symbol", "company_name", "price"
    )
    return sinks.start_append(parsed, target, checkpoint, available_now=available_now)


def start_latest_quotes(
    messages: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a complete table of every symbol's newest quote: symbol, ts, price, company_name.

    Equal times go to the greatest message_id, then to the highest price and the greatest company
    name. Copies and late messages change nothing, so the stream needs no watermark.
    """
    newest = F.max(F.struct(F.col("publish_ts").alias("ts"), "message_id", "price", "company_name"))
    found = quotes.parse_quotes(messages).groupBy("symbol").agg(newest.alias("newest"))
    latest = found.select("symbol", "newest.ts", "newest.price", "newest.company_name")
    return sinks.start_complete(latest, target, checkpoint, available_now=available_now)


def start_landing(
    messages: DataFrame, ticks: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Land a message stream: bad messages to ``quarantine`` and valid quotes to ``ticks``.

    Each message id lands once, however much later its copies arrive. Copies share their publish
    time, so each micro-batch looks up only the days that it holds.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        days = quotes.publish_days(batch)
        distinct = quotes.distinct_messages(batch).withColumn("day", utc_day(F.col("publish_ts")))
        keep = ("message_id", "publish_ts", "day")
        found = quotes.parse_quotes(distinct, keep).withColumnRenamed("publish_ts", "ts")
        sinks.write_new_rows(found, batch_id, ticks, "message_id", days)
        sinks.write_new_rows(quotes.invalid_messages(distinct, keep), batch_id, quarantine, "message_id", days)

    return sinks.start_batches(messages, land, checkpoint, available_now)


def start_topic_tables(
    messages: DataFrame,
    leaderboard: str,
    top_price: str,
    quarantine: str,
    checkpoint: str,
    delay: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """One topic to two named tables, ``leaderboard`` and ``top_price``; bad messages to a folder."""
    ticks = message_ticks(messages, delay)
    common = {"delay": None, "available_now": available_now, "writer_for": sinks.table_writer}
    return [
        start_quarantine(messages, quarantine, f"{checkpoint}/quarantine", delay, available_now),
        start_leaderboard(ticks, leaderboard, f"{checkpoint}/leaderboard", **common),
        start_top_price(ticks, top_price, f"{checkpoint}/top_price", **common),
    ]


def start_gate(
    polls: DataFrame,
    target: str,
    errors: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Status-200 responses to ``target`` and the rest to ``errors``, one query each."""
    return [
        sinks.start_append(responses.gate(polls), target, f"{checkpoint}/gate", available_now=available_now),
        sinks.start_append(
            responses.held_back(polls), errors, f"{checkpoint}/errors", available_now=available_now
        ),
    ]


def start_allow_list(
    ticks: DataFrame, allowed: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Tick rows of allow-listed symbols (a static table), unchanged."""
    return sinks.start_append(keep_symbols(ticks, allowed), target, checkpoint, available_now=available_now)


def start_publish(
    ticks: DataFrame, target: str, checkpoint: str, delay: str = DEFAULT_DELAY, available_now: bool = True
) -> StreamingQuery:
    """Append one JSON envelope per event time once the watermark passes it."""
    encoded = publish.encode_quotes(_watermarked_ticks(ticks, delay))
    return sinks.start_append(encoded, target, checkpoint, available_now=available_now)


def start_running_mean(
    ticks: DataFrame,
    target: str,
    checkpoint: str,
    n: int | None = None,
    price_scale: int | None = boards.EXACT_SCALE,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a complete table of the mean price per symbol, or only the top ``n``."""
    means = mean_by_symbol(valid_ticks(ticks).select("symbol", "price"), price_scale)

    def rank(batch: DataFrame) -> DataFrame:
        if n is None:
            return batch
        return batch.orderBy(F.col("average").desc(), F.col("symbol").asc()).limit(n)

    return sinks.start_complete(means, target, checkpoint, transform=rank, available_now=available_now)
