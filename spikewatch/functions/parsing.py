"""Strict parsers for timestamp and numeric strings.

Spark's built-in casts also accept strings such as ``2024-01-30``, ``1d`` or ``Infinity``, which would turn a
malformed query result into a data point that looks valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATETIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO timestamp with at least second precision, assuming UTC if it has no offset; null if invalid."""
    text = F.trim(text)
    with_utc_suffix = F.when(
        _is_full_match(text, _DATETIME_PATTERN), F.concat(text, F.lit("Z"))
    )
    with_offset = F.when(
        _is_full_match(text, _DATETIME_PATTERN + _UTC_OFFSET_PATTERN), text
    ).otherwise(with_utc_suffix)
    return with_offset.try_cast("timestamp")


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal number with an optional sign and exponent as a double; null if invalid."""
    text = F.trim(text)
    return F.when(_is_full_match(text, _DECIMAL_PATTERN), text.try_cast("double"))


def is_blank(text: Column | str) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
