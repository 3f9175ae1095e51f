"""Feature engineering for metric points: lag differences, hour of day and day of week."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.errors import SchemaError
from spikewatch.functions.times import (
    HOUR,
    timestamp_literal,
    utc_date,
    utc_hour,
    periods_between,
)
from spikewatch.functions.values import array_literal, finite_or_null, all_not_null
from spikewatch.operators.batches import (
    Batches,
    filter_to_lookback,
    max_setting,
    batch_setting_column,
)
from spikewatch.operators.series import order_series
from spikewatch.operators.skew import Salting, get_rows_per_part
from spikewatch.schemas import (
    BATCH,
    FEATURE_PREFIX,
    NAME,
    SERIES_KEY,
    TIMESTAMP,
    VALUE,
    quote_identifier,
    require_columns,
)
from spikewatch.session import task_count
from spikewatch.settings import BatchSettings, Stage
from spikewatch.sources.scratch import materialize

# Calendar features by name. dayofweek runs from 1 (Sunday) to 7 (Saturday), but the one-hot flags cover 0 to 6
# to match existing stored models. Saturday only gets a flag if its optional feature is enabled.
_BASE_FEATURE_SQL = {
    **{f"x_hour_is_{hour}": f"if(_hour = {hour}, 1, 0)" for hour in range(24)},
    **{f"x_dayofweek_is_{day}": f"if(_day = {day}, 1, 0)" for day in range(7)},
}
_OPTIONAL_FEATURE_SQL = {
    "x_hour_of_day": "_hour",
    "x_is_am": "if(_hour < 12, 1, 0)",
    "x_is_weekday": "if(_day >= 2 AND _day <= 6, 1, 0)",
    "x_is_saturday": "if(_day = 7, 1, 0)",
}
_BINARY_FEATURE_SQL = {*_BASE_FEATURE_SQL.values(), *_OPTIONAL_FEATURE_SQL.values()} - {
    _OPTIONAL_FEATURE_SQL["x_hour_of_day"]
}
# Each limit corresponds to about 30 seconds of training or scoring per task.
_SERIES_PER_TASK = 1_000
_SKEWED_PARTS_PER_TASK = 16


@dataclass(frozen=True)
class FeatureSet:
    """Metric points and their feature definitions.

    Attributes:
        rows: The points, kept narrow to reduce the size of downstream shuffles.
        expressions: SQL expression for each feature, evaluated against ``rows``.
        names: Feature names used by each batch.
        salting: Salting for skewed metrics that have too many rows for one task.
        keys: Grouping columns; one model is trained per group.
        row_hash: SQL hash that distributes a series' rows evenly. Rows share a hash only if all features match.
        sized_like: A DataFrame with the same series as ``rows`` that is cheaper to scan for size estimates.
        n_tasks: Number of tasks that produce ``rows``, or 0 to let Spark decide.
    """

    rows: DataFrame
    expressions: Mapping[str, str]
    names: Mapping[str, tuple[str, ...]]
    salting: Salting = Salting()
    keys: tuple[str, ...] = SERIES_KEY
    row_hash: str = "xxhash64(position)"
    sized_like: DataFrame | None = None
    n_tasks: int = 0

    @classmethod
    def from_columns(cls, df: DataFrame, batch_name: str) -> FeatureSet:
        """Build a feature set from the ``x_`` columns of a user-supplied DataFrame."""
        require_columns(df, (TIMESTAMP, NAME, VALUE), "the feature query")
        names = tuple(name for name in df.columns if name.startswith(FEATURE_PREFIX))
        if not names:
            raise SchemaError(
                f"the feature query has no column starting with {FEATURE_PREFIX}; it has {df.columns}"
            )
        point_cols = (
            TIMESTAMP,
            F.lit(batch_name).alias(BATCH),
            NAME,
            F.col(VALUE).cast("double"),
        )
        # Use safe aliases, since some Spark APIs cannot handle special characters in user-defined column names.
        aliases = {name: f"_x{i}" for i, name in enumerate(names)}
        feature_cols = (
            F.col(quote_identifier(name)).alias(alias)
            for name, alias in aliases.items()
        )
        df = materialize(
            df.filter(all_not_null(NAME, TIMESTAMP)).select(*point_cols, *feature_cols)
        )
        # xxhash64 skips nulls, so hash them as NaN.
        hash_args = ", ".join(
            f"coalesce(CAST({alias} AS DOUBLE), double('nan'))"
            for alias in aliases.values()
        )
        return cls(
            df,
            aliases,
            {batch_name: names},
            Salting.of(df),
            row_hash=f"xxhash64({hash_args})",
        )

    def with_rows(self, df: DataFrame) -> FeatureSet:
        return replace(self, rows=df)

    def materialized(self) -> FeatureSet:
        return replace(self, rows=materialize(self.rows), sized_like=None, n_tasks=0)

    def task_count(self) -> int:
        """Return the number of training or scoring tasks to use, based on the approximate series count."""
        df = self.rows if self.sized_like is None else self.sized_like
        (n_series,) = df.select(
            F.approx_count_distinct(F.xxhash64(*self.keys), rsd=0.1)
        ).first()
        required_tasks = (
            n_series / _SERIES_PER_TASK
            + self.salting.n_heavy_parts / _SKEWED_PARTS_PER_TASK
        )
        # Matching the upstream task count avoids another shuffle.
        return max(task_count(df.sparkSession), math.ceil(required_tasks), self.n_tasks)

    def wide(self) -> DataFrame:
        """Return the points in wide format: timestamp, name, value and one column per feature."""
        feature_exprs = (
            f"{sql} AS {quote_identifier(name)}"
            for name, sql in self.expressions.items()
        )
        return self.rows.selectExpr(TIMESTAMP, NAME, VALUE, *feature_exprs)

    def vector(self) -> Column:
        """Return the features of all batches as one array column, indexed by ``offsets``."""
        return F.expr(
            "array("
            + ", ".join(f"CAST({sql} AS DOUBLE)" for sql in self.expressions.values())
            + ")"
        )

    def is_flag(self) -> list[bool]:
        """Return whether each element of ``vector`` is a built-in binary (0/1) feature."""
        return [sql in _BINARY_FEATURE_SQL for sql in self.expressions.values()]

    def packed_vector(self) -> tuple[Column, Column]:
        """Return ``vector`` in compact form: a bitmask of the built-in binary features, preceded by an array of the rest."""
        numeric_exprs = {
            name: sql
            for name, sql in self.expressions.items()
            if sql not in _BINARY_FEATURE_SQL
        }
        binary_exprs = (
            sql for sql in self.expressions.values() if sql in _BINARY_FEATURE_SQL
        )
        bitmask_sql = " | ".join(
            f"shiftleft(bigint({sql}), {bit})" for bit, sql in enumerate(binary_exprs)
        )
        return replace(self, expressions=numeric_exprs).vector(), F.expr(
            bitmask_sql or "0L"
        )

    def by_name(self) -> Column:
        """Return a map column from feature name to value."""
        return F.map_from_arrays(array_literal(self.expressions), self.vector())

    def offsets(self) -> dict[str, dict[str, int]]:
        """Map each batch's feature names, in order, to their indices in ``vector``."""
        offset_by_name = {name: i for i, name in enumerate(self.expressions)}
        return {
            batch: {name: offset_by_name[name] for name in names}
            for batch, names in self.names.items()
        }

    def numbered(self) -> FeatureSet:
        """Add ``row_no``, the row number within each series, oldest first. Requires built-in features."""
        if not self.salting.is_needed:
            oldest_first = Window.partitionBy(*self.keys).orderBy(F.desc("position"))
            return self.with_rows(
                self.rows.withColumn("row_no", F.row_number().over(oldest_first))
            )
        # Positions are unique within a series, so bucketing by position bounds the window partition size.
        join_keys = [*self.keys, "_block"]
        df = self.rows.withColumn(
            "_block",
            F.expr(f"position div {get_rows_per_part(self.rows.sparkSession)}"),
        )
        running_count = F.sum("count").over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_block"))
        )
        block_offsets = (
            df.groupBy(*join_keys)
            .count()
            .select(*join_keys, (running_count - F.col("count")).alias("_before"))
        )
        row_no = F.col("_before") + F.row_number().over(
            Window.partitionBy(*join_keys).orderBy(F.desc("position"))
        )
        return self.with_rows(
            df.join(block_offsets, join_keys)
            .withColumn("row_no", row_no.cast("int"))
            .drop("_block", "_before")
        )


def lag_diff_name(lag: int) -> str:
    return f"x_metric_value_lag{lag}_diff"


def has_lags(n_lags: int) -> Column:
    """Return a predicate that is true when the built-in lag differences 0 through ``n_lags`` are all non-null."""
    return all_not_null(*map(lag_diff_name, range(n_lags + 1)))


def feature_names(batch: BatchSettings) -> tuple[str, ...]:
    """Return the names of the built-in features enabled for a batch, in order."""
    diff_names = map(lag_diff_name, range(batch.preprocess_n_lags + 1))
    optional_names = (
        name
        for name in _OPTIONAL_FEATURE_SQL
        if getattr(batch, "preprocess_feature_" + name.removeprefix(FEATURE_PREFIX))
    )
    return (*diff_names, *_BASE_FEATURE_SQL, *optional_names)


def build_features(
    points: DataFrame, batches: Batches, stage: Stage, run_time: datetime
) -> FeatureSet:
    """Build the training or scoring set from each non-stale metric's latest points that have all their lags.

    Lags can read points beyond the rank limit, but not beyond the lookback window. Points after the run
    time are included; filter them out first to reproduce a past run.
    """
    return build_features_as_of(
        filter_to_lookback(points, batches, stage, run_time),
        batches,
        stage,
        timestamp_literal(run_time),
    )


def build_features_as_of(
    points: DataFrame,
    batches: Batches,
    stage: Stage,
    as_of: Column,
    keys: Sequence[str] = SERIES_KEY,
    extra_lags: int = 0,
) -> FeatureSet:
    """Like ``build_features``, for points already filtered to the lookback window. ``as_of`` may depend on ``keys``.

    Rows are ordered by timestamp, then value, and are not deduplicated. NaN and infinite values are treated
    as null: such a row is still ranked, but is dropped along with any row whose required lags reference it.
    ``extra_lags`` adds that many optional lag differences, which are null where unavailable.
    """
    lags = range(
        max_setting(batches, lambda batch: batch.preprocess_n_lags) + extra_lags + 1
    )
    series = order_series(
        points.select(*keys, TIMESTAMP, finite_or_null(VALUE).alias(VALUE)),
        look_back=len(lags),
        keys=keys,
        max_rank=max_setting(batches, lambda batch: batch.limits(stage).max_n),
        has_repeats=True,
    )
    newest_first = series.newest_first
    value_cols = [VALUE, *(f"_lag{lag + 1}" for lag in lags)]
    lag_cols = {
        value_cols[lag + 1]: F.lead(VALUE, lag + 1).over(newest_first) for lag in lags
    }
    # Apply the window with the more specific ordering first, so all windows share one sort.
    df = series.rows.withColumns({**lag_cols, "position": series.position})
    df = df.withColumns({"_rank": series.rank, "_newest": series.newest})

    has_all_lags = batch_setting_column(
        batches,
        lambda batch: batch.preprocess_n_lags,
        lambda n_lags: all_not_null(*value_cols[: n_lags + 2]),
    )
    is_recent = F.col("_rank") <= batch_setting_column(
        batches, lambda batch: batch.limits(stage).max_n
    )
    is_fresh = periods_between("_newest", as_of, HOUR) <= batch_setting_column(
        batches, lambda batch: batch.limits(stage).max_idle_hours
    )
    df = df.filter(series.is_own & has_all_lags & is_recent & is_fresh).select(
        *keys,
        TIMESTAMP,
        VALUE,
        "position",
        *(
            F.expr(f"{value_cols[lag]} - {value_cols[lag + 1]} AS {lag_diff_name(lag)}")
            for lag in lags
        ),
        utc_hour(TIMESTAMP).alias("_hour"),
        F.dayofweek(utc_date(TIMESTAMP)).alias("_day"),
    )

    names = {batch.metric_batch_name: feature_names(batch) for batch in batches}
    optional_exprs = {
        name: sql
        for name, sql in _OPTIONAL_FEATURE_SQL.items()
        if any(name in batch_features for batch_features in names.values())
    }
    expressions = {
        **{name: name for name in map(lag_diff_name, lags)},
        **_BASE_FEATURE_SQL,
        **optional_exprs,
    }
    return FeatureSet(
        df,
        expressions,
        names,
        series.salting,
        tuple(keys),
        sized_like=points,
        n_tasks=series.n_tasks,
    )


def build_feature_arrays(features: FeatureSet, batches: Batches) -> DataFrame:
    """Return each point with a ``features`` array containing only its batch's built-in features, in order."""

    def build_mask(batch_features: tuple[str, ...]) -> Column:
        return array_literal(
            (name in batch_features for name in features.expressions), "boolean"
        )

    feature_mask = batch_setting_column(batches, feature_names, build_mask)
    feature_array = F.array_compact(
        F.zip_with(
            feature_mask,
            features.vector(),
            lambda is_used, value: F.when(is_used, value),
        )
    )
    return features.rows.select(
        TIMESTAMP, BATCH, NAME, VALUE, feature_array.alias("features")
    )
