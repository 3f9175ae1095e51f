"""Column expressions shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``body`` to the result.

    Spark re-evaluates an expression at every reference, which inside an array function means once
    per element. A separate column does not help, as the optimizer may inline the expression.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, passing it to Spark as one JSON string rather than element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def count_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, predicate))
