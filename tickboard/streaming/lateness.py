"""How many ticks of a live stream come too late for their windows, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickboard.operators.ticks import valid_ticks
from tickboard.operators.windows import check_horizons
from tickboard.plans import boards
from tickboard.sources import sinks


def late_counts(ticks: DataFrame, horizons: Sequence[tuple[int, int, str]], watermark_us: int | None) -> DataFrame:
    """One row per horizon of (size, slide, tag), also for a table without valid ticks.

    Columns are received_from and latest, the least received_ts and greatest ts of valid ticks;
    aggregation_type; ticks, their number; late_ticks, those with a window that ends at or before the
    watermark (microseconds since the epoch); lost_ticks, those without any other window.
    """
    check_horizons(horizons)
    us = F.unix_micros("ts")
    counts = [F.min("received_ts").alias("received_from"), F.max("ts").alias("latest"), F.count(F.lit(1)).alias("ticks")]
    for size, slide, tag in horizons:
        step, length = slide * 1_000_000, size * 1_000_000
        first_end = (F.floor((us - length) / F.lit(step)) + 1) * step + length
        last_end = F.floor(us / F.lit(step)) * step + length
        passed = lambda end: F.count_if(end <= F.lit(watermark_us).cast("long"))
        counts += [passed(first_end).alias(f"late_{tag}"), passed(last_end).alias(f"lost_{tag}")]
    rows = [
        F.struct(F.lit(tag).alias("aggregation_type"), F.col(f"late_{tag}").alias("late_ticks"), F.col(f"lost_{tag}").alias("lost_ticks"))
        for _, _, tag in horizons
    ]
    return valid_ticks(ticks).agg(*counts).select("received_from", "latest", "ticks", F.inline(F.array(*rows)))


def late_counts_writer(path: str, horizons: Sequence[tuple[int, int, str]], delay: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch's counts to a folder of its own.

    The folder before tells how far event time had come, so a repeated batch writes the same again.
    """

    reached: dict[int, int | None] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        known = reached.get(batch_id - 1)
        if batch_id > 0 and known is None:
            before = batch.sparkSession.read.parquet(f"{path}/batch={batch_id - 1}")
            known = before.select(F.unix_micros(F.max("latest"))).first()[0]
        counts = late_counts(batch, horizons, None if known is None else known - delay * 1_000_000)
        latest = F.greatest("latest", F.timestamp_micros(F.lit(known).cast("long")))
        seen = Observation()
        counts = counts.withColumn("latest", latest).observe(seen, F.max(F.unix_micros("latest")).alias("latest"))
        counts.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        reached.clear()
        reached[batch_id] = seen.get["latest"]

    return write


def start_late_report(
    ticks: DataFrame,
    target: str,
    checkpoint: str,
    horizons: Sequence[tuple[int, int, str]] = boards.HORIZONS,
    delay: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Append late_counts of every micro-batch, for a leaderboard that allows ``delay`` seconds.

    The watermark of a batch is the greatest ``ts`` of all earlier batches minus the delay.
    """
    return sinks.start_batches(ticks, late_counts_writer(target, horizons, delay), checkpoint, available_now)
