"""Mean price per symbol, over all input or per event-time window.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch, as built by
``pyspark.sql.functions.window``. A hopping window of 15 minutes every 10 seconds
puts each tick in 90 windows. On bounded input the ticks are first reduced to a
(sum, count) per symbol and pane, the pane being the greatest common divisor of
size and slide. The sum of a window is what came until its end less what had left
by its start, so all window lengths are worked out from one sorted row per pane,
not 90. Ticks are shuffled once, to the task that works out the means of
their symbol, and become panes there.

Streams have three forms. ``tickboard.streaming.panes`` keeps only recent ticks and
works out closed windows as here. ``windowed_means`` keeps a row of state per symbol
and open window, with an aggregation for each horizon. ``means_by_window_end`` keeps
the same rows in one aggregation for all horizons, so that one watermark judges each
window of a late tick on its own.
"""

from collections.abc import Sequence
from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions.prices import price_units, units_mean
from tickboard.operators.leaders import leading_spans, merge_panes

# Unit sums are exact when price_scale is given; plain double sums otherwise.
_SUM = "_sum"
_COUNT = "_count"
# Seconds in a block of windows.
BLOCK = 86_400


def _seconds(s: int) -> str:
    return f"{int(s)} seconds"


def check_window(size: int, slide: int) -> None:
    if size <= 0 or slide <= 0:
        raise ValueError("window size and slide must be positive")
    if slide > size:
        raise ValueError("slide may not exceed window size")


def price_value(price: Column, price_scale: int | None) -> Column:
    return price_units(price, price_scale) if price_scale is not None else price


def _average(price_scale: int | None) -> Column:
    if price_scale is None:
        return F.col(_SUM) / F.col(_COUNT)
    return units_mean(F.col(_SUM), F.col(_COUNT), price_scale)


def mean_by_symbol(ticks: DataFrame, price_scale: int | None = None) -> DataFrame:
    """symbol, average over all input. Partial aggregation absorbs hot symbols."""
    agg = ticks.groupBy("symbol").agg(
        F.sum(price_value(F.col("price"), price_scale)).alias(_SUM), F.count(F.lit(1)).alias(_COUNT)
    )
    return agg.select("symbol", _average(price_scale).alias("average"))


def pane_sums(
    ticks: DataFrame,
    pane: int,
    price_scale: int | None = None,
    published_after: int | None = None,
    passed: Column | None = None,
) -> DataFrame:
    """(symbol, pane_start, first_end, _sum, _count): ticks as parts of panes of ``pane`` seconds.

    Parts of one pane are added up by ``merge_panes``, once they are dealt out. Times are in seconds since the epoch. Windows that end before ``first_end`` do not hold the
    row. With ``published_after``, those are the windows whose result was published, that many
    seconds after their end, before the tick's ``received_ts``. With ``passed``, those that end at or
    before that second; null means none.
    """
    step = pane * 1_000_000
    start = F.floor(F.unix_micros(F.col("ts")) / F.lit(step)) * pane
    first_end = start + pane
    if published_after is not None:
        seen = F.unix_micros("received_ts") - F.lit(published_after * 1_000_000)
        first_end = F.greatest(first_end, F.ceil(seen / F.lit(step)) * pane)
    if passed is not None:
        first_end = F.greatest(first_end, F.floor(passed / F.lit(pane)) * pane + pane)
    value = price_value(F.col("price"), price_scale).alias(_SUM)
    return ticks.select("symbol", start.alias("pane_start"), first_end.alias("first_end"), value, F.lit(1).cast("long").alias(_COUNT))


def _window(number: Column, size: Column, slide: Column) -> Column:
    start = number * slide
    return F.struct(F.timestamp_seconds(start).alias("start"), F.timestamp_seconds(start + size).alias("end"))


def _changes(panes: DataFrame, step: int) -> DataFrame:
    """When the ticks of panes come into windows and leave them, for windows that start and end at multiples of ``step``.

    Windows hold what ``came`` until their end and had not ``left`` by their start. A pane has one row
    ``at`` the same time for both, unless its ticks were late: then windows of at most ``late`` seconds
    had all closed before, and never hold them.
    """
    came, left = F.ceil(F.col("first_end") / F.lit(step)) * step, (F.floor(F.col("pane_start") / F.lit(step)) + 1) * step
    timed = panes.select("symbol", "block", came.alias("came"), left.alias("left"), (came - left).alias("late"), _SUM, _COUNT)
    times = F.when(F.col("late") > 0, F.array("came", "left")).otherwise(F.array("came"))
    part = lambda kind, column: F.when(F.col(kind) == F.col("at"), F.col(column)).otherwise(0).alias(kind + column)
    parts = [part(kind, column) for kind in ("came", "left") for column in (_SUM, _COUNT)]
    return timed.withColumn("at", F.explode(times)).select("symbol", "block", "at", "late", *parts)


def window_spans(panes: DataFrame, horizons: Sequence[tuple[int, int, str]]) -> DataFrame:
    """Exact sums of all windows, as stretches of windows in a row with the same sum.

    Columns are aggregation_type, size, slide, symbol, block, number and next, the numbers of the first
    window and of the one after the last, _sum and _count. Sizes and slides must be pane multiples.

    Windows are numbered by start and cut into blocks by end, so that one task holds a symbol's panes of
    one block only. It sorts one row per pane for all horizons: a window's sum is what came until its end
    less what had left by its start, and both only ever grow.
    """
    longest = max(size for size, _, _ in horizons)
    blocks = F.sequence(F.floor(F.col("pane_start") / F.lit(BLOCK)), F.floor((F.col("pane_start") + longest) / F.lit(BLOCK)))
    dealt = panes.select("symbol", "pane_start", "first_end", _SUM, _COUNT, F.explode(blocks).alias("block")).repartition("symbol", "block")
    at, block_start, block_end = F.col("at"), F.col("block") * BLOCK, (F.col("block") + 1) * BLOCK
    order = Window.partitionBy("symbol", "block").orderBy("at")
    running: dict[str, Column] = {}

    def until(seconds: int, name: str, value: Column) -> Column:
        """An aggregate of all rows up to so many seconds after the row's time."""
        running[f"{name}_{seconds}"] = value.over(order.rangeBetween(Window.unboundedPreceding, seconds))
        return F.col(f"{name}_{seconds}")

    # The first time of a change that is more than so many seconds after the row's.
    after = lambda seconds: F.coalesce(until(seconds, "after", F.max("following")), until(0, "first", F.min("at")))

    def span(size: int, slide: int, tag: str, later: int) -> Column:
        """The windows with the same sum as the one that ends ``later`` seconds after the row's time."""
        held = lambda name: F.sum(F.when(F.col("late") < size, F.col(name)))
        total = lambda name, seconds: F.coalesce(until(seconds, f"{name}_{size}", held(name)), F.lit(0))
        number = lambda end: F.ceil((end - size) / F.lit(slide))
        stop = F.least(after(later), after(later - size) + size, block_end)
        # Another row may begin the same stretch at its own time.
        own = F.lit(True) if later == 0 else until(later, "latest", F.max("at")) < at + later
        return F.struct(
            F.lit(tag).alias("aggregation_type"),
            F.lit(size).alias("size"),
            F.lit(slide).alias("slide"),
            number(F.greatest(at + later, block_start)).alias("number"),
            F.when(own, number(stop)).alias("next"),
            *((total(f"came{c}", later) - total(f"left{c}", later - size)).alias(c) for c in (_SUM, _COUNT)),
        )

    changes = _changes(merge_panes(dealt, "block"), common_pane(horizons))
    changes = changes.withColumn("following", F.coalesce(F.lead("at").over(order), block_end))
    # Sums change at a row's time, and again for the windows that start then.
    spans = [span(*horizon, later) for horizon in horizons for later in (0, horizon[0])]
    # Of rows with the same time only the last one counts.
    each = changes.withColumns(running).where("following > at").select("symbol", "block", F.inline(F.array(*spans)))
    return each.where((F.col("next") > F.col("number")) & (F.col(_COUNT) > 0))


def tagged_windows(
    panes: DataFrame, horizons: Sequence[tuple[int, int, str]], price_scale: int | None, best: int | None = None
) -> DataFrame:
    """symbol, window, average, aggregation_type of all horizons from the same pane sums.

    With ``best``, symbols may be missing in windows where as many others have a higher mean, which
    saves most rows of a ranking. Sums of doubles would drift when panes leave them, so without a
    ``price_scale`` every pane is added to each of its windows instead.
    """
    if price_scale is None:
        return reduce(DataFrame.unionByName, (_windows_of_doubles(panes, *h) for h in horizons))
    if best is None:
        spans = window_spans(panes, horizons).withColumn("average", _average(price_scale))
    else:
        spans = leading_spans(panes, horizons, price_scale, best)
    each = spans.select("symbol", "average", "aggregation_type", "size", "slide", F.explode(F.sequence("number", F.col("next") - 1)).alias("number"))
    return each.select("symbol", _window(F.col("number"), F.col("size"), F.col("slide")).alias("window"), "average", "aggregation_type")


def _windows_of_doubles(panes: DataFrame, size: int, slide: int, tag: str) -> DataFrame:
    first = F.greatest(F.floor((F.col("pane_start") - size) / F.lit(slide)) + 1, F.ceil((F.col("first_end") - size) / F.lit(slide)))
    spans = merge_panes(panes).select("symbol", first.alias("first"), F.floor(F.col("pane_start") / F.lit(slide)).alias("last"), _SUM, _COUNT)
    each = spans.where("first <= last").select("symbol", F.explode(F.sequence("first", "last")).alias("number"), _SUM, _COUNT)
    sums = each.groupBy("symbol", "number").agg(F.sum(_SUM).alias(_SUM), F.sum(_COUNT).alias(_COUNT))
    window = _window(F.col("number"), F.lit(size), F.lit(slide)).alias("window")
    return sums.select("symbol", window, _average(None).alias("average"), F.lit(tag).alias("aggregation_type"))


def windowed_mean(
    ticks: DataFrame, size: int, slide: int | None = None, price_scale: int | None = None, best: int | None = None
) -> DataFrame:
    """symbol, window, average for windows of ``size`` seconds every ``slide`` seconds.

    ``slide`` defaults to ``size`` (tumbling). Streams need a watermark on ``ts``. ``best`` as for
    ``tagged_windows``; it changes nothing on streams and in tumbling windows.
    """
    slide = size if slide is None else slide
    check_window(size, slide)
    if ticks.isStreaming or size == slide:
        window = F.window("ts", _seconds(size), _seconds(slide))
        agg = ticks.groupBy("symbol", window.alias("window")).agg(
            F.sum(price_value(F.col("price"), price_scale)).alias(_SUM),
            F.count(F.lit(1)).alias(_COUNT),
        )
        return agg.select("symbol", "window", _average(price_scale).alias("average"))
    panes = pane_sums(ticks, gcd(size, slide), price_scale)
    return tagged_windows(panes, [(size, slide, "")], price_scale, best).drop("aggregation_type")


def check_horizons(horizons: Sequence[tuple[int, int, str]]) -> None:
    tags = [tag for _, _, tag in horizons]
    if len(set(tags)) != len(tags) or len(set((s, h) for s, h, _ in horizons)) != len(horizons):
        raise ValueError("horizons must have distinct tags and distinct windows")
    for size, slide, _ in horizons:
        check_window(size, slide)


def common_pane(horizons: Sequence[tuple[int, int, str]]) -> int:
    """The longest pane in seconds that every window of every horizon consists of."""
    return gcd(*(gcd(size, slide) for size, slide, _ in horizons))


def means_by_window_end(
    ticks: DataFrame, horizons: Sequence[tuple[int, int, str]], delay: str, price_scale: int | None = None
) -> DataFrame:
    """symbol, window (only its end), average, aggregation_type on a stream, from one aggregation.

    Sets the watermark, on the windows' ends: a tick counts in each of its windows that ends later
    than the latest tick minus ``delay``, the latest tick being taken at the start of its slide.
    """
    check_horizons(horizons)
    micros = F.unix_micros("ts")

    def windows(size: int, slide: int, tag: str) -> Column:
        step = slide * 1_000_000
        numbers = F.sequence(F.floor((micros - size * 1_000_000) / F.lit(step)) + 1, F.floor(micros / F.lit(step)))
        end = lambda n: F.timestamp_seconds(n * slide + size)
        return F.transform(numbers, lambda n: F.struct(F.lit(tag).alias("aggregation_type"), end(n).alias("window_end")))

    latest_end = max(size for size, _, _ in horizons)
    each = ticks.select("symbol", "price", F.inline(F.concat(*(windows(*h) for h in horizons))))
    sums = (
        each.withWatermark("window_end", f"{latest_end} seconds {delay}")
        .groupBy("aggregation_type", "symbol", "window_end")
        .agg(F.sum(price_value(F.col("price"), price_scale)).alias(_SUM), F.count(F.lit(1)).alias(_COUNT))
    )
    return means_of_sums(sums, price_scale)


def means_of_sums(sums: DataFrame, price_scale: int | None) -> DataFrame:
    """symbol, window, average, aggregation_type from sums and counts per window end."""
    return sums.select(
        "symbol", F.struct(F.col("window_end").alias("end")).alias("window"), _average(price_scale).alias("average"), "aggregation_type"
    )


def windowed_means(
    ticks: DataFrame,
    horizons: Sequence[tuple[int, int, str]],
    price_scale: int | None = None,
    published_after: int | None = None,
    best: int | None = None,
    passed: Column | None = None,
) -> DataFrame:
    """symbol, window, average, aggregation_type for several (size, slide, tag) horizons.

    On bounded input all horizons share one pane aggregate (one scan and one
    exchange, reused). On a stream every horizon windows the ticks itself.
    ``published_after``, ``passed`` and ``best`` are for bounded input only: see ``pane_sums`` and ``tagged_windows``.
    """
    check_horizons(horizons)
    if ticks.isStreaming:
        parts = [
            windowed_mean(ticks, size, slide, price_scale).withColumn("aggregation_type", F.lit(tag))
            for size, slide, tag in horizons
        ]
    else:
        return tagged_windows(pane_sums(ticks, common_pane(horizons), price_scale, published_after, passed), horizons, price_scale, best)
    return reduce(DataFrame.unionByName, parts)
