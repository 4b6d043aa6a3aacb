"""Streaming runs over the landed tables of a folder.

Each run reads a table as a file stream, processes everything available
(``availableNow``), waits for the query to finish and returns the sink read
back. Checkpoints and sinks live in a fresh folder under the session's
working folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickboard import schemas
from tickboard.operators import quotes
from tickboard.operators.ticks import watched_symbols
from tickboard.session import run_dir
from tickboard.sources import sinks
from tickboard.sources.tables import read_stream, read_table
from tickboard.streaming import jobs
from tickboard.streaming.standings import open_leaderboard

# Messages arrive up to a few hours late; copies must still meet their original.
MESSAGE_DELAY = "1 day"

QUOTE_ROW = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)
GATE_ROW = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def wait(*started: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for streaming queries to finish, re-raising the first failure."""
    for q in started:
        for one in q if isinstance(q, list) else [q]:
            one.awaitTermination()


def stream_quotes_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes flattened from the message stream, invalid messages to a quarantine sink."""
    out = run_dir(spark, "stream-quotes")
    messages = read_stream(spark, folder, "quote_messages")
    wait(
        jobs.start_quotes(messages, f"{out}/quotes", f"{out}/chk/quotes", MESSAGE_DELAY),
        jobs.start_quarantine(messages, f"{out}/quarantine", f"{out}/chk/quarantine", MESSAGE_DELAY),
    )
    return sinks.read_result(spark, f"{out}/quotes", QUOTE_ROW)


def stream_quote_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid messages of the message stream, each once; valid quotes go on to a tick table."""
    out = run_dir(spark, "stream-quarantine")
    messages = read_stream(spark, folder, "quote_messages")
    wait(jobs.start_landing(messages, f"{out}/ticks", f"{out}/quarantine", f"{out}/chk"))
    return sinks.read_result(spark, f"{out}/quarantine", schemas.QUARANTINE_ROW)


def stream_responses_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Status-200 responses from the response stream; the rest go to an error sink."""
    out = run_dir(spark, "stream-gate")
    polls = read_stream(spark, folder, "poll_responses")
    wait(jobs.start_gate(polls, f"{out}/messages", f"{out}/errors", f"{out}/chk"))
    return sinks.read_result(spark, f"{out}/messages", GATE_ROW)


def stream_ticks_allow_list(spark: SparkSession, folder: str) -> DataFrame:
    """Allow-listed tick rows from the tick stream, joined with the static instruments."""
    out = run_dir(spark, "stream-allow-list")
    ticks = read_stream(spark, folder, "quote_ticks")
    allowed = watched_symbols(read_table(spark, folder, "instruments"))
    wait(jobs.start_allow_list(ticks, allowed, f"{out}/ticks", f"{out}/chk"))
    return sinks.read_result(spark, f"{out}/ticks", schemas.TICKS)


def stream_mean_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Running mean per symbol over the tick stream, kept as a complete table."""
    out = run_dir(spark, "stream-means")
    ticks = read_stream(spark, folder, "quote_ticks")
    wait(jobs.start_running_mean(ticks, f"{out}/means", f"{out}/chk"))
    return sinks.read_latest(spark, f"{out}/means")


def stream_overall_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """All-time top three mean prices over a stream of envelope text lines."""
    out = run_dir(spark, "stream-overall")
    lines = read_stream(spark, folder, "envelope_lines")
    ticks = quotes.parse_quotes(lines, keep=("source_file", "line_no"))
    wait(jobs.start_running_mean(ticks, f"{out}/top", f"{out}/chk", n=3))
    return sinks.read_latest(spark, f"{out}/top")


def open_leaderboard_run(spark: SparkSession, folder: str) -> DataFrame:
    """Standings in the windows still open after a leaderboard stream has read all ticks and stopped."""
    out = run_dir(spark, "open-leaderboard")
    ticks = read_stream(spark, folder, "quote_ticks")
    wait(jobs.start_leaderboard(ticks, f"{out}/leaderboard", f"{out}/chk", exact_lateness=True))
    return open_leaderboard(spark, f"{out}/chk")


def latest_quotes_run(spark: SparkSession, folder: str) -> DataFrame:
    """The newest quote of every symbol in the message stream; invalid messages go to a quarantine sink."""
    out = run_dir(spark, "latest-quotes")
    messages = read_stream(spark, folder, "quote_messages")
    wait(
        jobs.start_latest_quotes(messages, f"{out}/latest", f"{out}/chk/latest"),
        jobs.start_quarantine(messages, f"{out}/quarantine", f"{out}/chk/quarantine", MESSAGE_DELAY),
    )
    return sinks.read_latest(spark, f"{out}/latest")
