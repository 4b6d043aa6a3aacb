"""Reference SQL for the tick queries, written for DuckDB over the landed tables.

Each constant states one result by brute force: hopping windows are generated
per tick, means come from exact integer sums of 0.0001 price units, and ranks
from ``row_number``. The tests run these statements with the tables registered
as views under their own names and compare the rows with the Spark queries.
"""

# Ticks that count: symbol and price present, price finite; times as epoch microseconds.
_VALID_TICKS = """
valid AS (
    SELECT epoch_us(ts) AS us, epoch_us(received_ts) AS rus, symbol, price,
           CAST(round(price * 10000) AS HUGEINT) AS units
    FROM quote_ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND isfinite(price)
)"""

_MEAN = "CAST(sum(units) AS DOUBLE) / CAST(count(*) * 10000 AS DOUBLE)"


def _end_text(us: str) -> str:
    return f"strftime(make_timestamp({us}), '%Y-%m-%d %H:%M:%S.%f')"


def _day(us: str) -> str:
    return f"CAST(make_timestamp({us}) AS DATE)"


def _windows(size: int, slide: int, source: str = "valid") -> str:
    """Every (tick, window) pair: windows start at multiples of ``slide`` and last ``size`` seconds."""
    span = -(-size // slide)
    return f"""
    SELECT t.*, (t.us // {slide * 1_000_000} - k.k) * {slide * 1_000_000} + {size * 1_000_000} AS end_us
    FROM {source} t, range(0, {span}) AS k(k)
    WHERE (t.us // {slide * 1_000_000} - k.k) * {slide * 1_000_000} + {size * 1_000_000} > t.us"""


def _window_means(size: int, slide: int, tag: str | None = None) -> str:
    tag_col = f", '{tag}' AS aggregation_type" if tag is not None else ""
    return f"""
    SELECT symbol, {_MEAN} AS average, end_us{tag_col}
    FROM ({_windows(size, slide)})
    GROUP BY symbol, end_us"""


def hopping_means_sql(size: int, slide: int) -> str:
    """symbol, average, timestamp per window of ``size`` seconds every ``slide`` seconds."""
    return f"""
WITH {_VALID_TICKS}
SELECT symbol, average, {_end_text('end_us')} AS timestamp
FROM ({_window_means(size, slide)})"""


def _ranked(horizons: list[tuple[int, int, str]], n: int) -> str:
    parts = " UNION ALL ".join(_window_means(s, h, tag) for s, h, tag in horizons)
    return f"""
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY aggregation_type, end_us ORDER BY average DESC, symbol ASC) AS rk
        FROM ({parts})
    ) WHERE rk <= {n}"""


def leaderboard_sql(horizons: list[tuple[int, int, str]], n: int = 3) -> str:
    """symbol, average, timestamp, aggregation_type: top ``n`` means per horizon and window."""
    return f"""
WITH {_VALID_TICKS}
SELECT symbol, average, {_end_text('end_us')} AS timestamp, aggregation_type
FROM ({_ranked(horizons, n)})"""


def _top_ticks(source: str = "valid", size: int = 300) -> str:
    return f"""
    SELECT symbol, price, end_us FROM (
        SELECT symbol, price, (us // {size * 1_000_000} + 1) * {size * 1_000_000} AS end_us,
               row_number() OVER (
                   PARTITION BY us // {size * 1_000_000} ORDER BY price DESC, symbol ASC) AS rk
        FROM {source}
    ) WHERE rk = 1"""


def top_price_sql(source: str = "valid") -> str:
    return f"""
WITH {_VALID_TICKS}
SELECT symbol, price, {_end_text('end_us')} AS timestamp, '1' AS aggregation_type
FROM ({_top_ticks(source)})"""


_HORIZONS = [(60, 10, "1"), (300, 10, "5"), (900, 10, "15")]

MEAN_PRICE_BY_SYMBOL = f"""
WITH {_VALID_TICKS}
SELECT symbol, {_MEAN} AS average FROM valid GROUP BY symbol"""

TOP3_MEAN_PRICE_OVERALL = f"""
SELECT symbol, average FROM ({MEAN_PRICE_BY_SYMBOL})
ORDER BY average DESC, symbol ASC LIMIT 3"""

HOPPING_MEANS_1M = hopping_means_sql(60, 10)
HOPPING_MEANS_5M = hopping_means_sql(300, 10)
HOPPING_MEANS_15M = hopping_means_sql(900, 10)
HOPPING_MEANS_90S_EVERY_60S = hopping_means_sql(90, 60)

HOPPING_MEANS_ALL_HORIZONS = f"""
WITH {_VALID_TICKS}
SELECT symbol, average, {_end_text('end_us')} AS timestamp, aggregation_type
FROM ({" UNION ALL ".join(_window_means(s, h, tag) for s, h, tag in _HORIZONS)})"""

LEADERBOARD_1M = leaderboard_sql([(60, 10, "1")])
LEADERBOARD_5M = leaderboard_sql([(300, 10, "5")])
LEADERBOARD_15M = leaderboard_sql([(900, 10, "15")])
LEADERBOARD_ALL_HORIZONS = leaderboard_sql(_HORIZONS)
LEADERBOARD_TOP1_1M = leaderboard_sql([(60, 10, "1")], n=1)
LEADERBOARD_TOP5_3M = leaderboard_sql([(180, 30, "3")], n=5)

TOP_PRICE_5M = top_price_sql()

WATCHLIST_TOP_PRICE_5M = f"""
WITH {_VALID_TICKS},
watched AS (
    SELECT * FROM valid WHERE symbol IN (SELECT symbol FROM instruments WHERE watched)
)
SELECT symbol, price, {_end_text('end_us')} AS timestamp, '1' AS aggregation_type
FROM ({_top_ticks('watched')})"""

LEADERBOARD_APPEARANCES_DAILY = f"""
WITH {_VALID_TICKS}
SELECT {_day('end_us')} AS day, aggregation_type, symbol,
       count(*) AS windows, max(average) AS best_average
FROM ({_ranked(_HORIZONS, 3)})
GROUP BY ALL"""

TOP_PRICE_WINS_DAILY = f"""
WITH {_VALID_TICKS}
SELECT {_day('end_us')} AS day, symbol, count(*) AS wins, max(price) AS top_price
FROM ({_top_ticks()})
GROUP BY ALL"""

WATCHED_TICKS = """
SELECT tick_id, ts, symbol, price, received_ts FROM quote_ticks
WHERE symbol IN (SELECT symbol FROM instruments WHERE watched)"""

STATUS_200_RESPONSES = """
SELECT response_id, requested_at AS ts, body AS value FROM poll_responses
WHERE status_code = 200"""

HELD_BACK_RESPONSES = """
SELECT response_id, requested_at, status_code, body FROM poll_responses
WHERE status_code IS NULL OR status_code <> 200"""

PRICE_BARS_5M = f"""
SELECT symbol, {_end_text('(epoch_us(ts) // 300000000 + 1) * 300000000')} AS timestamp,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, tick_id) AS close, count(*) AS ticks
FROM quote_ticks
WHERE symbol IS NOT NULL AND price IS NOT NULL AND isfinite(price)
GROUP BY ALL"""

TOP_PRICE_TIES_5M = f"""
WITH valid AS (
    SELECT (epoch_us(ts) // 300000000 + 1) * 300000000 AS end_us, symbol, price FROM note_ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND isfinite(price)
),
highest AS (SELECT end_us, max(price) AS price FROM valid GROUP BY end_us)
SELECT min(symbol) AS symbol, price, {_end_text('end_us')} AS timestamp, '1' AS aggregation_type,
       count(DISTINCT symbol) AS tied_symbols
FROM valid JOIN highest USING (end_us, price)
GROUP BY end_us, price"""

DAILY_MOVERS = """
WITH closes AS (
    SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, symbol,
           last(price ORDER BY ts, tick_id) AS close
    FROM quote_ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND isfinite(price)
    GROUP BY ALL
),
paired AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS previous_close FROM closes
)
SELECT day, symbol, previous_close, close, close / previous_close - 1 AS change
FROM paired WHERE previous_close > 0
QUALIFY row_number() OVER (PARTITION BY day ORDER BY close / previous_close DESC, symbol) <= 3"""

# A late tick is missing from windows that ended over 10 s before it arrived.
LEADERBOARD_CORRECTIONS = f"""
WITH {_VALID_TICKS},
placed AS (
    {" UNION ALL ".join(f"SELECT *, '{tag}' AS aggregation_type FROM ({_windows(s, h)})" for s, h, tag in _HORIZONS)}
),
boards AS (
    SELECT 'full' AS board, aggregation_type, end_us, symbol, {_MEAN} AS average
    FROM placed GROUP BY ALL
    UNION ALL
    SELECT 'live', aggregation_type, end_us, symbol, {_MEAN}
    FROM placed WHERE rus <= end_us + 10000000 GROUP BY ALL
),
ranked AS (
    SELECT * FROM boards QUALIFY row_number() OVER (
        PARTITION BY board, aggregation_type, end_us ORDER BY average DESC, symbol) <= 3
)
SELECT aggregation_type, {_end_text('end_us')} AS timestamp, symbol,
       max(average) FILTER (board = 'live') AS live_average,
       max(average) FILTER (board = 'full') AS full_average
FROM ranked GROUP BY aggregation_type, end_us, symbol
HAVING live_average IS DISTINCT FROM full_average"""

_PLAIN = "translate(trim({0}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

TICKS_WITH_INSTRUMENT = f"""
WITH same AS (
    SELECT t.tick_id, i.symbol FROM quote_ticks t JOIN instruments i ON t.symbol = i.symbol
),
alike AS (
    SELECT t.tick_id, min(i.symbol) AS symbol
    FROM quote_ticks t JOIN instruments i ON {_PLAIN.format('t.symbol')} = {_PLAIN.format('i.symbol')}
    WHERE t.tick_id NOT IN (SELECT tick_id FROM same)
    GROUP BY t.tick_id HAVING count(*) = 1
)
SELECT t.tick_id, t.ts, i.symbol, t.price, i.company_name, i.exchange
FROM (SELECT * FROM same UNION ALL SELECT * FROM alike) m
JOIN quote_ticks t USING (tick_id) JOIN instruments i ON i.symbol = m.symbol"""

FEED_OUTAGES = """
WITH polls AS (
    SELECT *, coalesce(status_code = 200, false) AS ok FROM poll_responses
),
numbered AS (
    SELECT *, count(*) FILTER (ok) OVER w AS good_before,
           min(requested_at) FILTER (ok) OVER (
               ORDER BY requested_at, response_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_good
    FROM polls
    WINDOW w AS (ORDER BY requested_at, response_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT first(response_id ORDER BY requested_at, response_id) AS first_response_id,
       min(requested_at) AS started_at, min(next_good) AS resumed_at, count(*) AS failed_polls
FROM numbered WHERE NOT ok GROUP BY good_before"""

# Ticks replayed one micro-batch per UTC hour of arrival: a batch's watermark is
# the latest valid event time of all earlier batches minus 10 s.
_HOURLY_WATERMARKS = """
hourly AS (
    SELECT *, rus // 3600000000 AS hour FROM valid
),
marks AS (
    SELECT hour, max(max(us)) OVER (
        ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS wm
    FROM hourly GROUP BY hour
),
arrived AS (
    SELECT h.*, m.wm FROM hourly h JOIN marks m USING (hour)
)"""

LATE_DROPPING_TOP_PRICE_5M = f"""
WITH {_VALID_TICKS}, {_HOURLY_WATERMARKS},
counted AS (
    SELECT * FROM arrived
    WHERE wm IS NULL OR (us // 300000000 + 1) * 300000000 > wm
)
SELECT symbol, price, {_end_text('end_us')} AS timestamp, '1' AS aggregation_type
FROM ({_top_ticks('counted')})"""


def late_dropping_leaderboard_sql(horizons: list[tuple[int, int, str]]) -> str:
    """The leaderboard of a stream with hourly batches, on which ticks miss the windows closed before."""
    parts = " UNION ALL ".join(
        f"""SELECT symbol, {_MEAN} AS average, end_us, '{tag}' AS aggregation_type
    FROM ({_windows(size, slide, 'arrived')}) WHERE wm IS NULL OR end_us > wm
    GROUP BY symbol, end_us"""
        for size, slide, tag in horizons
    )
    return f"""
WITH {_VALID_TICKS}, {_HOURLY_WATERMARKS},
means AS ({parts})
SELECT symbol, average, {_end_text('end_us')} AS timestamp, aggregation_type
FROM (
    SELECT *, row_number() OVER (PARTITION BY aggregation_type, end_us ORDER BY average DESC, symbol ASC) AS rk
    FROM means
) WHERE rk <= 3"""


LATE_DROPPING_LEADERBOARD_1M = late_dropping_leaderboard_sql([(60, 10, "1")])
LATE_DROPPING_LEADERBOARD_ALL = late_dropping_leaderboard_sql(_HORIZONS)

LATE_TICKS_BY_HOUR = f"""
WITH {_VALID_TICKS}, {_HOURLY_WATERMARKS}
SELECT make_timestamp(hour * 3600000000) AS received_hour, aggregation_type, count(*) AS ticks,
       count(*) FILTER ((us // 10000000 + 1) * 10000000 <= wm) AS late_ticks,
       count(*) FILTER (us // 10000000 * 10000000 + size * 1000000 <= wm) AS lost_ticks
FROM arrived, (VALUES (60, '1'), (300, '5'), (900, '15')) AS h(size, aggregation_type)
GROUP BY hour, aggregation_type"""

OPEN_LEADERBOARD = f"""
WITH {_VALID_TICKS}
SELECT symbol, average, {_end_text('end_us')} AS timestamp, aggregation_type
FROM ({_ranked(_HORIZONS, 3)})
WHERE end_us > (SELECT max(us) FROM valid) - 10000000"""

LEADERBOARD_BY_DAY = f"""
SELECT CAST(left(timestamp, 10) AS DATE) AS day, symbol, average, timestamp, aggregation_type
FROM ({LEADERBOARD_ALL_HORIZONS})"""

TICKS_FAR_OFF_THE_MEDIAN = """
WITH valid AS (
    SELECT *, CAST(ts AS DATE) AS day, CAST(round(price * 10000) AS BIGINT) AS units
    FROM quote_ticks WHERE symbol IS NOT NULL AND price IS NOT NULL AND isfinite(price)
),
medians AS (
    SELECT symbol, day, median(price) AS median_price, median(units) AS median_units FROM valid GROUP BY ALL
)
SELECT tick_id, ts, symbol, price, median_price FROM valid JOIN medians USING (symbol, day)
WHERE abs(units - median_units) * 5 > abs(median_units)"""

LEADERBOARD_STAYS = f"""
WITH {_VALID_TICKS},
board AS ({_ranked(_HORIZONS, 3)}),
numbered AS (
    SELECT *, end_us - 10000000 * row_number() OVER (PARTITION BY aggregation_type, symbol ORDER BY end_us) AS stay
    FROM board
)
SELECT aggregation_type, symbol, make_timestamp(min(end_us)) AS entered_at, make_timestamp(max(end_us)) AS last_at,
       count(*) AS windows, count(*) FILTER (rk = 1) AS led
FROM numbered GROUP BY aggregation_type, symbol, stay"""


def _window_sums(size: int) -> str:
    return f"SELECT symbol, end_us, sum(units) AS units, count(*) AS n FROM ({_windows(size, 10)}) GROUP BY symbol, end_us"


MEAN_CROSSOVERS = f"""
WITH {_VALID_TICKS},
sides AS (
    SELECT symbol, end_us, sign(a.units * b.n - b.units * a.n) AS side,
           CAST(a.units AS DOUBLE) / (a.n * 10000) AS mean_1m, CAST(b.units AS DOUBLE) / (b.n * 10000) AS mean_15m
    FROM ({_window_sums(60)}) a JOIN ({_window_sums(900)}) b USING (symbol, end_us)
),
steps AS (
    SELECT *, lag(side) OVER (PARTITION BY symbol ORDER BY end_us) AS before FROM sides WHERE side <> 0
)
SELECT symbol, {_end_text('end_us')} AS timestamp, CASE WHEN side > 0 THEN 'up' ELSE 'down' END AS direction,
       mean_1m, mean_15m
FROM steps WHERE before <> side"""
