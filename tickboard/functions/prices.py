"""Price expressions.

Means are computed exactly: each price is turned into an integer count of
``10**-scale`` units, sums stay integral, and the only rounding happens in the
final division, which IEEE arithmetic rounds correctly while the unit sum stays
below 2**53.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Blanks around it are allowed.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

DEFAULT_SCALE = 4


def is_valid_price(price: Column) -> Column:
    """True when the price is non-null and finite (NaN and infinities are invalid)."""
    return (
        price.isNotNull()
        & ~F.isnan(price)
        & (price != F.lit(float("inf")))
        & (price != F.lit(float("-inf")))
    )


def price_units(price: Column, scale: int = DEFAULT_SCALE) -> Column:
    """The price as a whole number of ``10**-scale`` units (round half up)."""
    return F.floor(price * F.lit(10.0**scale) + F.lit(0.5))


def units_mean(unit_sum: Column, count: Column, scale: int = DEFAULT_SCALE) -> Column:
    """Exact mean of prices given their unit sum and count, as a double."""
    return unit_sum.cast("double") / (count * F.lit(10**scale)).cast("double")


def parse_price_text(text: Column) -> Column:
    """Price text to double; null unless it is a decimal number that is finite.

    JSON numbers arrive here as their literal text, so one rule covers numeric
    and quoted prices. Booleans, units ("12.50 USD"), underscores, "nan" and
    "Infinity" all give null.
    """
    number = F.regexp_extract(text, DECIMAL_TEXT, 1)
    value = F.when(number != F.lit(""), number.try_cast("double"))
    return F.when(is_valid_price(value), value)
