"""Derived ratio metrics: one series divided by another at matching timestamps."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.values import finite_or_null, all_not_null, divide_or_zero
from spikewatch.operators.skew import Salting
from spikewatch.schemas import BATCH, NAME, POINTS_SCHEMA, TIMESTAMP, VALUE, to_ddl
from spikewatch.sources.scratch import MaterializedUnion, materialize

_IS_READY = "numerator_rows IS NOT NULL AND denominator_rows IS NOT NULL"


class ChainedRatioResult(NamedTuple):
    """Computed ratio points with their dependency ``depth``, and each unresolved ``ratio_name`` with its ``reason``."""

    points: DataFrame
    unresolved: DataFrame


def compute_ratios(definitions: DataFrame, points: DataFrame) -> DataFrame:
    """Compute ratios between stored series. Each matching pair of points yields a row, so duplicates fan out."""
    series = _clean_series(points)
    ready = materialize(
        _with_operand_row_counts(definitions, series.groupBy(NAME).count()).filter(
            _IS_READY
        )
    )
    return _divide_operands(ready, series, Salting.of(series))


def compute_chained_ratios(
    definitions: DataFrame, points: DataFrame
) -> ChainedRatioResult:
    """Compute ratios whose operands may be other ratios, nested to any depth.

    Stored series are deduplicated by keeping the maximum value per timestamp. Each iteration computes all
    ratios whose operands are available. A ratio stays unresolved if it has a missing operand, is part of a
    cycle, or depends on another unresolved ratio.
    """
    ratio_names = definitions.select(F.col("ratio_name").alias(NAME))
    valid_points = _clean_series(points).filter(all_not_null(VALUE))
    operand_points = Salting.of(valid_points).join(
        valid_points, _explode_operands(definitions).subtract(ratio_names), "left_semi"
    )
    series = base_series = materialize(
        operand_points.groupBy(NAME, TIMESTAMP).agg(F.max(VALUE).alias(VALUE))
    )
    computed = MaterializedUnion(
        points.sparkSession, to_ddl({**POINTS_SCHEMA, "depth": "int"})
    )
    pending = materialize(
        _with_operand_row_counts(definitions, base_series.groupBy(NAME).count())
    )
    for depth in count(1):
        ready = pending.filter(_IS_READY)
        if ready.isEmpty():
            break
        # A ratio of skewed series is also skewed, so recompute the salting on each iteration.
        computed.append(
            _divide_operands(ready, series, Salting.of(series)).withColumn(
                "depth", F.lit(depth)
            )
        )
        series = base_series.unionByName(computed.read().select(*base_series.columns))
        row_counts = ready.select(
            "ratio_name", F.least("numerator_rows", "denominator_rows")
        )
        pending = materialize(
            _with_operand_row_counts(pending.filter(f"NOT ({_IS_READY})"), row_counts)
        )
    return ChainedRatioResult(
        computed.read(),
        _with_unresolved_reason(pending, ratio_names.union(base_series.select(NAME))),
    )


def _clean_series(points: DataFrame) -> DataFrame:
    return points.filter(all_not_null(NAME, TIMESTAMP)).select(
        NAME, TIMESTAMP, finite_or_null(VALUE).alias(VALUE)
    )


def _explode_operands(definitions: DataFrame, *columns: str) -> DataFrame:
    return definitions.select(
        *columns, F.explode(F.array("numerator_name", "denominator_name")).alias(NAME)
    )


def _with_operand_row_counts(
    definitions: DataFrame, row_counts: DataFrame
) -> DataFrame:
    """Add an upper bound on the row count of each operand found in ``row_counts`` (name, count)."""
    for side in ("numerator", "denominator"):
        existing_count = (
            F.col(f"{side}_rows")
            if f"{side}_rows" in definitions.columns
            else F.lit(None)
        )
        definitions = definitions.join(
            row_counts.toDF(f"{side}_name", "length"), f"{side}_name", "left"
        )
        definitions = definitions.withColumn(
            f"{side}_rows", F.coalesce(existing_count, "length")
        ).drop("length")
    return definitions


def _divide_operands(
    definitions: DataFrame, series: DataFrame, salting: Salting
) -> DataFrame:
    """Replicate each ratio's shorter operand, join the longer one on name and timestamp, and divide.

    This way a long series shared by many ratios is read once instead of being replicated for each ratio.
    """
    operands = definitions.withColumn(
        "inverted", F.expr("denominator_rows < numerator_rows")
    ).selectExpr(
        "ratio_name",
        BATCH,
        "inverted",
        f"if(inverted, denominator_name, numerator_name) AS {NAME}",
        "if(inverted, numerator_name, denominator_name) AS longer_name",
    )
    longer_series = salting.join(
        series,
        operands.select(F.col("longer_name").alias(NAME)).distinct(),
        "left_semi",
    )
    longer_series = longer_series.selectExpr(
        f"{NAME} AS longer_name", TIMESTAMP, f"{VALUE} AS longer_value"
    )
    numerator = F.expr(f"if(inverted, longer_value, {VALUE})")
    denominator = F.expr(f"if(inverted, {VALUE}, longer_value)")
    return (
        salting.join(series, operands)
        .join(longer_series.hint("merge"), [TIMESTAMP, "longer_name"])
        .select(
            TIMESTAMP,
            BATCH,
            F.col("ratio_name").alias(NAME),
            divide_or_zero(numerator, denominator).alias(VALUE),
        )
    )


def _with_unresolved_reason(unresolved: DataFrame, known_names: DataFrame) -> DataFrame:
    unknown_operands = _explode_operands(unresolved, "ratio_name").join(
        known_names.distinct(), NAME, "left_anti"
    )
    reason = F.when(F.isnull(NAME), "null_operand").otherwise("unknown_operand")
    reasons = unknown_operands.groupBy("ratio_name").agg(F.min(reason).alias("reason"))
    return unresolved.join(reasons, "ratio_name", "left").selectExpr(
        "ratio_name", "coalesce(reason, 'cycle_or_unresolved_operand') AS reason"
    )
