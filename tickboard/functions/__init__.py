"""Column expressions shared by the operators: prices, times and JSON envelopes."""

from tickboard.functions.prices import is_valid_price, price_units, parse_price_text
from tickboard.functions.timefmt import utc_text, utc_day, window_end_text

__all__ = [
    "is_valid_price",
    "price_units",
    "parse_price_text",
    "utc_text",
    "utc_day",
    "window_end_text",
]
