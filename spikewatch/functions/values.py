"""Column expressions for sanitizing metric values and normalizing scores."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spikewatch.schemas import quote_identifier


def array_literal(values: Iterable[str | bool], kind: str = "string") -> Column:
    """Build an array literal from a single JSON string to avoid one Spark call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{kind}>")


def all_not_null(*column_names: str) -> Column:
    """Return true where all of the given columns are non-null."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in column_names)
    )


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) <= sys.float_info.max, value)


def finite_or_zero(value: Column) -> Column:
    """Cast a value of any type to a finite double, falling back to 0.0. Ingest stores values this way."""
    return F.coalesce(finite_or_null(value.try_cast("double")), F.lit(0.0))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0.0 if an operand is null, the denominator is zero or the result overflows."""
    return finite_or_zero(F.try_divide(numerator, denominator))


def anomaly_probability(
    raw_score: Column, score_min: Column, score_max: Column
) -> Column:
    """Min-max scale a raw score using the range of the training scores, and clip it to [0, 1]."""
    scaled = (raw_score - score_min) / F.when(
        score_max > score_min, score_max - score_min
    ).otherwise(1.0)
    return F.when(scaled < 0, 0.0).when(scaled > 1, 1.0).otherwise(scaled)
