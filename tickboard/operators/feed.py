"""How well the quote feed delivers: outages, and coverage of the requested tickers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions.timefmt import utc_day
from tickboard.operators.quotes import parse_quotes
from tickboard.operators.responses import gate, is_ok

_US_PER_HOUR = 3_600_000_000


def outages(responses: DataFrame) -> DataFrame:
    """first_response_id, started_at, resumed_at, failed_polls of every unbroken run of failed polls.

    Polls are ordered by request time and id. Every poll is put in a group with the last good poll
    before it: a group then holds one run and the good poll that ends it. That last good poll is
    looked for within the hour; only one row per hour is ordered over the whole table.
    """
    at = F.struct("requested_at", "response_id")
    hour = F.floor(F.unix_micros("requested_at") / F.lit(_US_PER_HOUR)).alias("hour")
    polls = responses.select(hour, at.alias("at"), F.when(is_ok(), at).alias("good"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = polls.groupBy("hour").agg(F.max("good").alias("last_good"))
    hours = hours.select("hour", F.max("last_good").over(earlier).alias("earlier"))
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    polls = polls.withColumn("before", F.max("good").over(within)).join(hours, "hour")
    failed = F.col("good").isNull()
    runs = polls.groupBy(F.coalesce("before", "earlier").alias("since")).agg(
        F.min(F.when(failed, F.col("at"))).alias("first"),
        F.max("good.requested_at").alias("resumed_at"),
        F.count_if(failed).alias("failed_polls"),
    )
    return runs.where("failed_polls > 0").select(
        F.col("first.response_id").alias("first_response_id"),
        F.col("first.requested_at").alias("started_at"),
        "resumed_at",
        "failed_polls",
    )


def coverage(responses: DataFrame) -> DataFrame:
    """day, symbol, polls, failed, delivered per UTC day and requested ticker.

    ``delivered`` counts the polls with a valid quote whose symbol equals the ticker.
    """
    named = F.transform(F.split("requested_symbols", ","), lambda s: F.trim(s))
    asked = responses.select(
        "response_id",
        utc_day(F.col("requested_at")).alias("day"),
        (~is_ok()).alias("is_failed"),
        F.explode(F.array_distinct(F.filter(named, lambda s: s != ""))).alias("symbol"),
    )
    came = parse_quotes(gate(responses), keep=("response_id",)).select("response_id", "symbol").distinct()
    found = asked.join(came.withColumn("came", F.lit(True)), ["response_id", "symbol"], "left")
    return found.groupBy("day", "symbol").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if("is_failed").alias("failed"),
        F.count("came").alias("delivered"),
    )
