"""Matching tick symbols, as received, with listed instruments."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _plain(symbol: Column) -> Column:
    """The symbol without blanks around it and with a-z as A-Z."""
    return F.translate(F.trim(symbol), ascii_lowercase, ascii_uppercase)


def with_instrument(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Adds ``listed``, the instrument's symbol, company_name and exchange, or null, to every tick.

    An instrument of exactly the tick's symbol comes first. Otherwise case and outer blanks are
    ignored, and the instrument counts only if no other one matches too.
    """
    listed = F.struct("symbol", "company_name", "exchange")
    exact = instruments.select(F.col("symbol").alias("_exact"), listed.alias("_listed"))
    mended = (
        instruments.groupBy(_plain(F.col("symbol")).alias("_plain"))
        .agg(F.count(F.lit(1)).alias("_matches"), F.first(listed).alias("_mended"))
        .where("_matches = 1")
    )
    found = ticks.join(exact, F.col("symbol") == F.col("_exact"), "left")
    found = found.join(mended, F.col("_listed").isNull() & (_plain(F.col("symbol")) == F.col("_plain")), "left")
    return found.select(*ticks.columns, F.coalesce("_listed", "_mended").alias("listed"))
