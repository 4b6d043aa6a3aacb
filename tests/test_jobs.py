"""Jobs that write tables: nothing is lost, repeated or half-read over several runs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickboard import schemas
from tickboard.functions.envelopes import raw_envelope
from tickboard.operators import feed, quotes
from tickboard.plans import boards, jobs
from tickboard.sources.compaction import compact, current_version, files_by_day
from tickboard.sources.sinks import _held, read_result, table_writer
from tickboard.sources.tables import read_stream, read_table, read_topic
from tickboard.streaming import jobs as stream_jobs
from tickboard.streaming.queries import wait

DAY = dt.datetime(2025, 6, 2, 14, 0, tzinfo=dt.timezone.utc)


def envelope(symbol: str, price: float) -> str:
    return '{"%s": {"quote": {"symbol": "%s", "latestPrice": %s}}}' % (symbol, symbol, price)


def messages(spark, rows):
    data = [(i, DAY + dt.timedelta(seconds=s), value) for i, s, value in rows]
    return spark.createDataFrame(data, schemas.MESSAGES)


def test_landing_adds_only_new_messages(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = messages(spark, [(1, 0, envelope("AAA", 1)), (2, 90_000, envelope("BBB", 2)), (3, 5, "no json")])
    # The second input repeats an old message and holds a late one for the first day.
    second = messages(spark, [(2, 90_000, envelope("BBB", 2)), (4, 7, envelope("CCC", 3)), (5, 8, "[1]")])
    for batch in (first, second, second):
        jobs.tick_landing_job(batch, f"{out}/ticks", f"{out}/bad")
    ticks = spark.read.parquet(f"{out}/ticks").select("message_id", "symbol", "price").collect()
    assert sorted(map(tuple, ticks)) == [(1, "AAA", 1.0), (2, "BBB", 2.0), (4, "CCC", 3.0)]
    assert sorted(r[0] for r in spark.read.parquet(f"{out}/bad").select("message_id").collect()) == [3, 5]


@pytest.mark.parametrize("tail", [" xyz", "}", "{}", ' , "B": {}', '{"A": {}}'])
def test_text_after_the_object_is_invalid(spark, tail):
    df = spark.createDataFrame([(envelope("AAA", 1) + tail,), (envelope("AAA", 1) + "  ",)], "value string")
    assert [r[0] is None for r in df.select(raw_envelope(df.value)).collect()] == [True, False]


def test_entry_given_as_text_is_invalid(spark):
    rows = messages(spark, [(1, 0, '{"A": "{\\"quote\\": {\\"symbol\\": \\"A\\", \\"latestPrice\\": 1}}"}'), (2, 0, envelope("B", 1))])
    assert [r.symbol for r in quotes.parse_quotes(rows).collect()] == ["B"]
    assert [r.message_id for r in quotes.invalid_messages(rows).collect()] == [1]


def test_message_stream_feeds_every_horizon(spark):
    """The same messages as a stream and as a table give the same leaderboard."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, 7 * i, envelope("SYM%d" % (i % 5), i % 11)) for i in range(200)]
    real = messages(spark, rows)
    end = messages(spark, [(-1, 10**7, envelope("END", 0))])
    real.union(end).coalesce(1).write.parquet(f"{out}/quote_messages.parquet")
    source = read_stream(spark, f"file://{out}", "quote_messages")
    ticks = stream_jobs.message_ticks(source, "1 day")
    for _ in range(2):
        wait(stream_jobs.start_leaderboard(ticks, f"{out}/board", f"{out}/chk", delay=None))
    got = read_result(spark, f"{out}/board", schemas.LEADERBOARD_ROW)
    want = boards.leaderboard(quotes.quotes_to_ticks(quotes.parse_quotes(real), "publish_ts"))
    assert {r[0] for r in got.select("aggregation_type").distinct().collect()} == {"1", "5", "15"}
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_folder_named_by_uri_reads_like_its_path(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_table(spark, sf001, "instruments").write.parquet(os.path.join(out, "instruments.parquet"))
    counts = set()
    for i, folder in enumerate((out, f"file://{out}")):
        stream = read_stream(spark, folder, "instruments")
        query = stream.writeStream.format("memory").queryName(f"seen{i}").trigger(availableNow=True).start()
        query.awaitTermination()
        counts.add(spark.table(f"seen{i}").count())
    assert counts == {read_table(spark, sf001, "instruments").count()}


def poll(i: int, seconds: int, asked: str, status: int | None, body: str | None):
    return (i, DAY + dt.timedelta(seconds=seconds), asked, status, body, 5)


def test_coverage_counts_polls_per_ticker(spark):
    """Made-up polls: blanks and repeats in the request, a failure, a quote nobody asked for."""
    rows = [
        poll(1, 0, "AAA, BBB,,AAA ", 200, envelope("AAA", 1)),
        poll(2, 10, "AAA", 500, envelope("AAA", 1)),
        poll(3, 20, "AAA", None, None),
        poll(4, 30, "BBB", 200, envelope("CCC", 1)),
        poll(5, 86_400, "bbb", 200, envelope("BBB", 1)),
    ]
    got = feed.coverage(spark.createDataFrame(rows, schemas.RESPONSES)).collect()
    first, second = DAY.date(), DAY.date() + dt.timedelta(days=1)
    assert sorted(map(tuple, got)) == [(first, "AAA", 3, 2, 1), (first, "BBB", 2, 0, 0), (second, "bbb", 1, 0, 0)]


def test_outages_run_over_hours_and_to_the_end(spark):
    status = [500, 200, 404, None, 503, 200, 200, None]
    rows = [poll(i, 3000 * i, "A", code, None) for i, code in enumerate(status)]
    got = feed.outages(spark.createDataFrame(rows, schemas.RESPONSES)).collect()
    at = lambda i: (DAY + dt.timedelta(seconds=3000 * i)).replace(tzinfo=None)
    assert sorted(map(tuple, got)) == [(0, at(0), at(1), 1), (2, at(2), at(5), 3), (7, at(7), None, 1)]


def test_published_messages_give_back_the_ticks(spark):
    """The highest price of each instant and symbol comes back from the written messages."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ticks = [(1, DAY, "A", 1.5, DAY), (2, DAY, "A", 2.5, DAY), (3, DAY, 'B"é', 3.0, DAY), (4, DAY, None, 1.0, DAY), (5, DAY, "C", float("nan"), DAY)]
    jobs.publish_job(spark.createDataFrame(ticks, schemas.TICKS), f"{out}/messages")
    written = spark.read.parquet(f"{out}/messages")
    assert written.count() == 1
    assert sorted((r.symbol, r.price) for r in quotes.parse_quotes(written, keep=("ts",)).collect()) == [("A", 2.5), ('B"é', 3.0)]


@pytest.mark.parametrize("source_format, payload", [("json", "string"), ("parquet", "binary")])
def test_topic_feeds_named_tables(spark, source_format, payload):
    """Text and byte payloads of any file format give the rows of the batch queries, once each."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    real = messages(spark, [(i, 40 * i, envelope("SYM%d" % (i % 5), i % 11)) for i in range(40)] + [(90, 5, None)])
    end = messages(spark, [(-1, 10**7, envelope("END", 0))])
    sent = real.union(real.limit(9)).union(end).withColumn("value", F.col("value").cast(payload))
    sent.write.format(source_format).save(f"{out}/topic")
    topic = read_topic(spark, source_format, {"path": f"{out}/topic"}, sent.schema)
    board, top = f"board_{source_format}", f"top_{source_format}"
    for _ in range(2):
        wait(stream_jobs.start_topic_tables(topic, board, top, f"{out}/bad", f"{out}/chk", "1 day"))
    ticks = quotes.quotes_to_ticks(quotes.parse_quotes(real), "publish_ts")
    for table, want in ((board, boards.leaderboard(ticks)), (top, boards.top_price(ticks))):
        assert sorted(map(tuple, spark.table(table).drop("batch").collect())) == sorted(map(tuple, want.collect()))
    assert [r.message_id for r in spark.read.parquet(f"{out}/bad").collect()] == [90]


def test_batches_without_rows_leave_a_named_table_as_it_is(spark):
    write = table_writer("board_of_batches")
    rows = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "symbol string, average double")
    for batch_id, batch in enumerate([rows, rows.limit(0), rows.where("symbol = 'B'")]):
        for _ in range(2):
            write(batch, batch_id)
    held = spark.table("board_of_batches").select("batch", "symbol").collect()
    assert sorted(map(tuple, held)) == [(0, "A"), (0, "B"), (2, "B")]


def test_landing_stream_keeps_late_copies_out(spark):
    """A copy that comes days later, after a restart, changes neither table."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inputs = [
        [(1, 0, envelope("AAA", 1)), (1, 0, envelope("AAA", 1)), (2, 5, "no json")],
        [(3, 10**6, envelope("BBB", 2))],
        [(1, 0, envelope("AAA", 1)), (2, 5, "no json"), (4, 10**6, None)],
    ]
    for rows in inputs:
        messages(spark, rows).coalesce(1).write.mode("append").parquet(f"{out}/quote_messages.parquet")
        stream = read_stream(spark, out, "quote_messages", max_files_per_trigger=1)
        wait(stream_jobs.start_landing(stream, f"{out}/ticks", f"{out}/bad", f"{out}/chk"))
    assert sorted(r.message_id for r in spark.read.parquet(f"{out}/ticks").collect()) == [1, 3]
    assert sorted(r.message_id for r in spark.read.parquet(f"{out}/bad").collect()) == [2, 4]


def test_landing_looks_up_only_the_days_of_its_input(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old = messages(spark, [(1, 0, envelope("AAA", 1)), (2, 90_000, envelope("BBB", 2))])
    jobs.tick_landing_job(old, f"{out}/ticks", f"{out}/bad")
    later = messages(spark, [(2, 90_000, envelope("BBB", 2)), (3, 90_001, "no json")])
    days = quotes.publish_days(later)
    held = _held(spark.read.parquet(f"{out}/ticks"), f"{out}/ticks", days)
    assert [r.message_id for r in held.collect()] == [2]
    plan = held._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(" in plan and "PushedFilters: []" in plan


def test_compaction_keeps_every_row_and_the_stream_goes_on(spark):
    """One file per day of results; a stopped run and an unfinished batch change nothing."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, 3600 * i, envelope("SYM%d" % (i % 3), i % 7)) for i in range(40)] + [(99, 10**7, envelope("END", 0))]
    table, checkpoint, day = f"{out}/board", f"{out}/chk", F.to_date(F.left("timestamp", F.lit(10)))
    read = lambda: read_result(spark, current_version(spark, table), schemas.LEADERBOARD_ROW)
    merge = lambda: compact(spark, table, checkpoint, schemas.LEADERBOARD_ROW, day)
    assert merge() == f"{table}/version=0"
    for part in (rows[:20], rows[20:30], rows[30:]):
        messages(spark, part).write.mode("append").parquet(f"{out}/quote_messages.parquet")
        ticks = stream_jobs.message_ticks(read_stream(spark, out, "quote_messages"), "10 seconds")
        wait(stream_jobs.start_leaderboard(ticks, current_version(spark, table), checkpoint, delay=None))
        before = sorted(map(tuple, read().collect()))
        # A run that stopped halfway leaves a folder without a mark.
        os.makedirs(f"{table}/version={len(os.listdir(table))}/batch=0")
        new = merge()
        assert new == current_version(spark, table) and sorted(map(tuple, read().collect())) == before
        assert {r.files for r in files_by_day(read(), day).collect()} == {1}
    want = boards.leaderboard(quotes.quotes_to_ticks(quotes.parse_quotes(messages(spark, rows[:-1])), "publish_ts"))
    assert before == sorted(map(tuple, want.collect()))
    read().limit(1).write.parquet(f"{new}/batch=999")
    with pytest.raises(ValueError, match="not finished"):
        merge()
