"""Envelope parsing, the strict parse, invalid-message set-aside and publishing, on built rows.

The messages and ticks below are made up for the tests; several are malformed on purpose.
"""

import datetime as dt
import json
import os
import tempfile

import pytest

from tickboard import schemas
from tickboard.operators import publish, quotes
from tickboard.operators.ticks import valid_ticks
from tickboard.plans import queries as q

T0 = dt.datetime(2025, 6, 2, 9, 30, tzinfo=dt.timezone.utc)


def at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def utc(seconds: int) -> dt.datetime:
    """The naive UTC datetime a collected timestamp comes back as."""
    return at(seconds).replace(tzinfo=None)


def quote(symbol, price, company=None) -> dict:
    inner = {"symbol": symbol, "latestPrice": price}
    if company is not None:
        inner["companyName"] = company
    return {"quote": inner}


MESSAGES = [
    (1, at(0), json.dumps({"A": quote("AAA", 10.5, "A Co"), "B": quote("BBB", "  12.25 ")})),
    (1, at(0), json.dumps({"A": quote("AAA", 10.5, "A Co"), "B": quote("BBB", "  12.25 ")})),
    (2, at(1), "{'A': {'quote': {'symbol': 'AAA', 'latestPrice': 1}}}"),
    (3, at(2), None),
    (4, at(3), "{}"),
    (5, at(4), json.dumps({"A": 5})),
    (6, at(5), '{"A": {"quote": {"symbol": "X", "latestPrice": 1}}, "A": {"quote": {"symbol": "Y", "latestPrice": 2}}}'),
    (7, at(6), json.dumps({"A": quote("Z", True), "B": quote("W", 3)})),
    (8, at(7), json.dumps({"A": quote("N", "NaN")})),
    (9, at(8), '{"A": {"quote": {"symbol": "\\u00c9X", "latestPrice": 1e2}}}'),
    (10, at(9), json.dumps({"A": quote("lower ", "-2.5e1", "Low"), "B": {"quote": {"latestPrice": 4}}})),
    (11, at(10), "not json"),
    (12, at(11), json.dumps({"A": {"other": 1}})),
]

# Quotes the parse keeps: (message_id, symbol, company_name, price).
EXPECTED_QUOTES = {
    (1, "AAA", "A Co", 10.5),
    (1, "BBB", None, 12.25),
    (6, "Y", None, 2.0),
    (7, "W", None, 3.0),
    (9, "ÉX", None, 100.0),
    (10, "lower ", "Low", -25.0),
}
EXPECTED_INVALID = {2, 3, 5, 7, 8, 10, 11, 12}


@pytest.fixture(scope="module")
def landed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(MESSAGES, schemas.MESSAGES).coalesce(1).write.parquet(
        os.path.join(folder, "quote_messages.parquet")
    )
    return folder


def test_parse_keeps_valid_quotes(spark, landed):
    rows = q.quotes_parse(spark, landed).collect()
    got = {(r.message_id, r.symbol, r.company_name, r.price) for r in rows}
    assert got == EXPECTED_QUOTES
    assert len(rows) == len(EXPECTED_QUOTES)
    assert all(r.ts == utc(0) for r in rows if r.message_id == 1)


def test_invalid_messages_cover_the_rest(spark, landed):
    rows = q.invalid_messages(spark, landed).collect()
    ids = [r.message_id for r in rows]
    assert sorted(ids) == sorted(EXPECTED_INVALID)
    assert all(r.reason for r in rows)
    by_id = {m[0]: m[2] for m in MESSAGES}
    assert all(r.value == by_id[r.message_id] for r in rows)
    valid_ids = {m[0] for m in MESSAGES} - EXPECTED_INVALID
    assert valid_ids == {1, 4, 6, 9}


def test_strict_parse_fails_on_any_invalid_message(spark, landed):
    with pytest.raises(Exception, match="invalid quote message"):
        q.quotes_parse_strict(spark, landed).collect()


def test_strict_parse_equals_parse_on_valid_messages(spark):
    good = [m for m in MESSAGES if m[0] in (1, 4, 6, 9)]
    df = spark.createDataFrame(good, schemas.MESSAGES)
    strict = quotes.parse_quotes(quotes.distinct_messages(df), on_error="fail")
    loose = quotes.parse_quotes(quotes.distinct_messages(df))
    assert sorted(strict.collect()) == sorted(loose.collect())
    assert strict.count() == 4


TICKS = [
    (1, at(0), "AAA", 10.0, at(1)),
    (2, at(0), "AAA", 11.0, at(1)),
    (3, at(0), "AAA", 11.0, at(2)),
    (4, at(0), "BBB", 5.5, at(1)),
    (5, at(0), None, 7.0, at(1)),
    (6, at(60), "CCC", float("nan"), at(61)),
    (7, at(60), "CCC", None, at(61)),
    (8, at(60), "DDD", 0.1234, at(61)),
    (9, at(120), "EEE", float("inf"), at(121)),
]


def test_publish_round_trips_through_the_parse(spark):
    ticks = spark.createDataFrame(TICKS, schemas.TICKS)
    encoded = publish.encode_quotes(valid_ticks(ticks))
    rows = encoded.collect()
    assert sorted(r.ts for r in rows) == [utc(0), utc(60)]
    messages = encoded.selectExpr("monotonically_increasing_id() AS message_id", "ts AS publish_ts", "value")
    parsed = quotes.parse_quotes(messages, keep=("publish_ts",)).collect()
    got = sorted((r.publish_ts, r.symbol, r.price) for r in parsed)
    assert got == [(utc(0), "AAA", 11.0), (utc(0), "BBB", 5.5), (utc(60), "DDD", 0.1234)]
    assert quotes.invalid_messages(messages).count() == 0
