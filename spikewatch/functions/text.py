"""Formatting helpers for alert messages. All rounding is half to even."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spikewatch.functions.times import integer_divide

BAR_WIDTH = 50

# HTML special characters and their entities. The ampersand must come first.
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}
# Special sequences in Spark SQL string literals; the last would trigger variable substitution.
_SQL_ESCAPES = {"\\": "\\\\", "'": "''", "${": "$\\{"}
# Integers below this limit fit in a bigint, where arithmetic is exact.
_EXACT_INTEGER_LIMIT = 9e18


def to_hundredths(value: Column) -> Column:
    """Multiply the value by 100 and round to the nearest integer."""
    return F.rint(value * 100)


def format_value(value: Column, pattern: str = "") -> Column:
    """Round the value to two decimal places and apply a ``format_number`` pattern such as ``#,##0.00``.

    By default, use thousands separators, with two decimals for values below 1 (including all negatives) and none otherwise.
    """
    hundredths = to_hundredths(value)
    if pattern:
        return F.call_function("format_number", hundredths / 100, F.lit(pattern))
    decimals = F.when(hundredths < 100, 2).otherwise(0)
    exact_text = F.call_function(
        "format_number", _to_exact_decimal(hundredths) / 100, decimals
    )
    return F.when(F.abs(hundredths) < _EXACT_INTEGER_LIMIT, exact_text).otherwise(
        F.call_function("format_number", value, decimals)
    )


def bar_length(value: Column, max_value: Column) -> Column:
    """Return the bar length, scaled so that ``max_value`` fills ``BAR_WIDTH``; 0 for non-positive values."""
    hundredths = to_hundredths(value)
    max_hundredths = to_hundredths(max_value)
    return (
        F.when(hundredths <= 0, 0)
        .when(
            max_hundredths < _EXACT_INTEGER_LIMIT,
            integer_divide(
                _to_exact_decimal(hundredths) * BAR_WIDTH,
                _to_exact_decimal(max_hundredths),
            ),
        )
        .otherwise(F.floor(value / max_value * BAR_WIDTH))
        .cast("int")
    )


def to_percent(share: Column) -> Column:
    """Round a fraction to two decimal places, multiply by 100 and truncate. Uses doubles, so 0.29 yields 28."""
    return (to_hundredths(share) / 100 * 100).cast("int")


def spaces(count: Column) -> Column:
    return F.repeat(F.lit(" "), count)


def escape_html(text: Column) -> Column:
    return _replace_all(text, _HTML_ESCAPES)


def escape_sql(text: Column) -> Column:
    """Escape text for use in a single-quoted Spark SQL string literal."""
    return _replace_all(text, _SQL_ESCAPES)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _to_exact_decimal(integral_value: Column) -> Column:
    return integral_value.try_cast("bigint").cast("decimal(20,0)")
