"""UTC text and dates computed from epoch arithmetic.

The results do not depend on ``spark.sql.session.timeZone``: the date comes from
whole days since the epoch and the clock from the remainder.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def utc_text(ts: Column) -> Column:
    """Timestamp as UTC text 'yyyy-MM-dd HH:mm:ss.SSSSSS'."""
    us = F.unix_micros(ts)
    day = F.floor(us / F.lit(_US_PER_DAY))
    rest = us - day * F.lit(_US_PER_DAY)
    secs = F.floor(rest / F.lit(1_000_000))
    micros = rest - secs * F.lit(1_000_000)
    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit(" "),
        _pad(F.floor(secs / 3600), 2),
        F.lit(":"),
        _pad(F.floor(secs / 60) % 60, 2),
        F.lit(":"),
        _pad(secs % 60, 2),
        F.lit("."),
        _pad(micros, 6),
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def window_end_text(window: Column) -> Column:
    """The exclusive end of a time window, as UTC text."""
    return utc_text(window.getField("end"))
