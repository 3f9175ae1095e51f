"""Exact ranks, lags and moving averages over time series of any length.

A regular window processes an entire series in one task. This module instead range-partitions a skewed
series into slices of roughly equal size. Each slice includes the last few preceding rows as overlap and
carries the count of rows after it, so a window over the slice gives the same result as a window over the
full series. Other series are not split, and without skew the plan is just the regular window.

Spark sizes tasks by compressed bytes, and points compress so well that one task would sort millions of
them. For large inputs, the number of tasks is therefore derived from the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spikewatch.operators.skew import (
    GROUP_RANK,
    SkewedKeys,
    Salting,
    top_n_per_group,
    can_push_down_window_limit,
    get_rows_per_part,
    sample_for_skew,
    get_sort_task_count,
    get_rows_per_task,
)
from spikewatch.schemas import BATCH, NAME, SERIES_KEY, TIMESTAMP, VALUE
from spikewatch.settings import UNLIMITED
from spikewatch.sources.scratch import materialize

SLICE = "_slice"
_IS_OVERLAP = "_borrowed"

Aggregate = Callable[[Column], Column]
# Functions that merge two partial aggregates, either of which may be null.
_AGGREGATE_COMBINERS = {
    F.sum: lambda a, b: F.coalesce(F.col(a) + F.col(b), a, b),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class OrderedSeries:
    """Rows prepared for windows with a bounded lookback. Filter on ``is_own`` afterwards to drop overlap rows.

    ``n_tasks`` is the number of partitions, or 0 if partitioning is left to Spark.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    has_repeats: bool
    salting: Salting = Salting()
    n_tasks: int = 0

    @property
    def is_sliced(self) -> bool:
        return self.salting.is_needed

    @property
    def slice_keys(self) -> tuple[str, ...]:
        return (*self.keys, SLICE) if self.is_sliced else self.keys

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys)

    @property
    def newest_first(self) -> WindowSpec:
        """The window ordered by descending timestamp, so ``lead`` returns earlier rows."""
        tiebreakers = (
            [F.desc(VALUE), *([_IS_OVERLAP] if self.is_sliced else [])]
            if self.has_repeats
            else []
        )
        return self.window.orderBy(F.desc(TIMESTAMP), *tiebreakers)

    @property
    def is_own(self) -> Column:
        return ~F.col(_IS_OVERLAP) if self.is_sliced else F.lit(True)

    @property
    def rank(self) -> Column:
        """The rank within the full series: 1 plus the number of rows with later timestamps."""
        rank = F.rank().over(self._by_time).cast("bigint")
        if not self.is_sliced:
            return rank
        return rank + F.expr(
            f"_rows_after - if({TIMESTAMP} = _next_timestamp, _rows_at_next_timestamp, 0)"
        )

    @property
    def position(self) -> Column:
        """The 1-based row number within the full series, latest first. Unlike ``rank``, it has no ties."""
        position = F.row_number().over(self.newest_first).cast("bigint")
        return position + F.col("_rows_after") if self.is_sliced else position

    @property
    def newest(self) -> Column:
        """The latest timestamp in the series."""
        max_timestamp = F.max(TIMESTAMP).over(
            self._by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            F.coalesce("_series_end", max_timestamp)
            if self.is_sliced
            else max_timestamp
        )

    def with_running(
        self,
        aggregates: Mapping[str, tuple[Aggregate, Column]],
        tiebreaker: str,
        direction: Callable[[str], Column],
    ) -> OrderedSeries:
        """Add running sum, min or max columns, ordered by timestamp and ``tiebreaker``. Slices must not overlap."""
        running_window = self.window.orderBy(
            direction(TIMESTAMP), direction(tiebreaker)
        )
        rows = self.rows.withColumns(
            {
                name: agg(value).over(running_window)
                for name, (agg, value) in aggregates.items()
            }
        )
        if not self.is_sliced:
            return replace(self, rows=rows)
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = F.struct(
            *(
                agg(agg(value)).over(preceding_slices).alias(name)
                for name, (agg, value) in aggregates.items()
            )
        )
        n_preceding = F.count("*").over(preceding_slices).alias("n")
        slices = self.rows.groupBy(*self.slice_keys).agg(
            prefix_aggs.alias("_carried"), n_preceding
        )
        # Only slices of skewed series have a preceding slice, so at most about MAX_PARTS rows are broadcast.
        rows = rows.join(
            F.broadcast(slices.filter("n > 0").drop("n")), list(self.slice_keys), "left"
        )
        combined = {
            name: _AGGREGATE_COMBINERS[agg](name, f"_carried.{name}")
            for name, (agg, _) in aggregates.items()
        }
        return replace(self, rows=rows.withColumns(combined).drop("_carried"))

    @property
    def _by_time(self) -> WindowSpec:
        return self.window.orderBy(F.desc(TIMESTAMP))

    def _limited(self, n_timestamps: int) -> OrderedSeries:
        if n_timestamps >= UNLIMITED:
            return self
        recent_rows = top_n_per_group(
            self.rows,
            self.slice_keys,
            [F.desc(TIMESTAMP)],
            F.dense_rank(),
            n_timestamps,
        )
        return replace(self, rows=recent_rows.drop(GROUP_RANK))

    def _thinned(self, skewed_keys: SkewedKeys, n_timestamps: int) -> OrderedSeries:
        """Apply the timestamp limit to skewed metrics only, to avoid sorting other rows before the shuffle."""
        # Unlike a join, a filter on the name is pushed down to the scan, so no row is computed in both branches.
        is_skewed = F.col(NAME).isin(skewed_keys.keys[NAME].unique().to_pylist())
        unskewed_rows = self.rows.filter(~is_skewed)
        skewed_rows = self.rows.filter(is_skewed)
        return replace(
            self,
            rows=unskewed_rows.unionByName(
                replace(self, rows=skewed_rows)._limited(n_timestamps).rows
            ),
        )

    def _spread(self, n_rows: int, n_timestamps: int) -> OrderedSeries:
        """Like ``_limited``, but repartition if ``n_rows`` needs multiple tasks, in which case no slice may be skewed."""
        spark = self.rows.sparkSession
        if n_rows <= get_rows_per_task(spark):
            return self._limited(n_timestamps)
        # Spark drops a constant batch name from a window's partition keys, so including it would add a shuffle.
        partition_keys = (key for key in self.slice_keys if key != BATCH)
        n_tasks = get_sort_task_count(spark, n_rows)
        rows = self.rows.repartition(n_tasks, *partition_keys)
        if n_timestamps < UNLIMITED:
            rows = rows.withColumn(
                GROUP_RANK, F.dense_rank().over(self._by_time)
            ).filter(F.col(GROUP_RANK) <= n_timestamps)
        return replace(self, rows=rows.drop(GROUP_RANK), n_tasks=n_tasks)


def order_series(
    rows: DataFrame,
    look_back: int,
    *,
    keys: Sequence[str] = SERIES_KEY,
    max_rank: int = UNLIMITED,
    has_repeats: bool = False,
    sized_like: DataFrame | None = None,
) -> OrderedSeries:
    """Prepare rows for windows with a lookback of ``look_back`` rows. Keys and timestamps must be non-null.

    ``max_rank`` is the largest rank the caller will keep, so older rows need not be shuffled.
    Set ``has_repeats`` if any number of rows may share a timestamp: they are ordered by value and may be
    split across slices. Otherwise, rows with the same timestamp stay in one slice. ``sized_like`` is sampled
    for size and skew instead of ``rows``; pass it when ``rows`` is expensive to compute.
    """
    spark = rows.sparkSession
    keys = tuple(keys)
    n_timestamps = max_rank + look_back
    sample_source = rows if sized_like is None else sized_like
    unsliced = OrderedSeries(rows, keys, has_repeats)
    can_push_down = can_push_down_window_limit(spark, n_timestamps)
    # Pushing the rank limit below the shuffle is enough to handle a skewed series, unless many rows share a rank.
    if can_push_down and not has_repeats and sized_like is None:
        return unsliced._limited(n_timestamps)
    skewed_keys, n_rows = SkewedKeys.with_total(sample_source, keys)
    if skewed_keys is None:
        return unsliced._spread(n_rows, n_timestamps)
    if can_push_down and not (
        has_repeats and _has_timestamp_skew(sample_source, keys, n_timestamps)
    ):
        pruned = (
            unsliced._thinned(skewed_keys, n_timestamps)
            if n_rows > get_rows_per_task(spark)
            else unsliced
        )
        return pruned._spread(n_rows, n_timestamps)

    # Materialize the slices: they are read several times and their assignment is partly nondeterministic.
    assigned_rows = _assign_slices(
        rows,
        _compute_slice_boundaries(sample_source, skewed_keys, keys, has_repeats),
        keys,
        has_repeats,
    )
    if sized_like is None:
        sliced_rows = materialize(assigned_rows.filter(F.isnotnull(SLICE)))
    else:
        assigned_rows = materialize(assigned_rows)
        sliced_rows = assigned_rows.filter(F.isnotnull(SLICE))
    single_slice_columns = {
        SLICE: F.lit(0),
        _IS_OVERLAP: F.lit(False),
        "_rows_after": F.lit(0),
    }
    unsliced_rows = assigned_rows.filter(F.isnull(SLICE)).withColumns(
        single_slice_columns
    )
    all_rows = unsliced_rows.unionByName(
        _add_slice_overlap(sliced_rows, keys, look_back, has_repeats),
        allowMissingColumns=True,
    )
    return OrderedSeries(
        all_rows, keys, has_repeats, skewed_keys.salting(spark)
    )._spread(n_rows, n_timestamps)


def _has_timestamp_skew(
    rows: DataFrame, keys: tuple[str, ...], n_timestamps: int
) -> bool:
    """Return whether the latest timestamps of any series may have too many rows for one task.

    The sample is so sparse that a timestamp almost never appears twice unless hundreds of rows share it.
    """
    sample, samples_per_part = sample_for_skew(
        rows.select(*keys, TIMESTAMP), get_rows_per_part(rows.sparkSession)
    )
    timestamp_counts = sample.groupBy(*keys, TIMESTAMP).count()
    latest_counts = top_n_per_group(
        timestamp_counts, keys, [F.desc(TIMESTAMP)], F.row_number(), n_timestamps
    )
    totals = latest_counts.groupBy(*keys).agg(
        F.sum("count").alias("hits"), F.count("*").alias("timestamps")
    )
    return not totals.filter(
        f"hits >= {2 * samples_per_part} AND hits >= timestamps + 2"
    ).isEmpty()


def _sort_key(has_repeats: bool) -> Column:
    """Build the sort key for rows in a series. Identical rows are interchangeable, so their order may be random."""
    tiebreakers = [F.col(VALUE), F.rand().alias("chance")] if has_repeats else []
    return F.struct(F.unix_micros(TIMESTAMP).alias("time"), *tiebreakers)


def _compute_slice_boundaries(
    rows: DataFrame, skewed_keys: SkewedKeys, keys: tuple[str, ...], has_repeats: bool
) -> pa.Table:
    """Return each skewed series' slice boundaries as ascending sort keys, at most about MAX_PARTS in total."""
    sample, samples_per_part = sample_for_skew(rows, skewed_keys.rows_per_part)
    return (
        sample.join(
            F.broadcast(rows.sparkSession.createDataFrame(skewed_keys.keys)),
            list(keys),
            "left_semi",
        )
        .select(*keys, _sort_key(has_repeats).alias("sort_key"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("sort_key")).alias("ascending"))
        .select(
            *keys,
            F.expr(
                f"filter(ascending, (sort_key, i) -> i > 0 AND i % {samples_per_part} = 0) AS _cuts"
            ),
        )
        .toArrow()
    )


def _assign_slices(
    rows: DataFrame, boundaries: pa.Table, keys: tuple[str, ...], has_repeats: bool
) -> DataFrame:
    """Assign each row of a skewed series a slice index by binary search over the boundaries; other rows get null."""
    initial_columns = {
        "_sort_key": _sort_key(has_repeats),
        SLICE: F.when(F.isnotnull("_cuts"), 0),
    }
    rows = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(boundaries)), list(keys), "left"
    ).withColumns(initial_columns)
    max_boundaries = max(map(len, boundaries["_cuts"]), default=0)
    for step in reversed([2**bit for bit in range(max_boundaries.bit_length())]):
        is_past_boundary = F.get("_cuts", F.col(SLICE) + (step - 1)) <= F.col(
            "_sort_key"
        )
        rows = rows.withColumn(
            SLICE, F.col(SLICE) + F.when(is_past_boundary, step).otherwise(0)
        )
    return rows.drop("_cuts", "_sort_key")


def _add_slice_overlap(
    rows: DataFrame, keys: tuple[str, ...], look_back: int, has_repeats: bool
) -> DataFrame:
    """Extend each slice with overlap rows from earlier slices and the row counts of later slices."""
    slice_keys = [*keys, SLICE]
    slice_stats = _summarize_slices(rows, keys, look_back)
    sort_order = (
        [F.desc(TIMESTAMP), F.desc(VALUE)] if has_repeats else [F.desc(TIMESTAMP)]
    )
    overlap_rows = (
        top_n_per_group(
            rows,
            slice_keys,
            sort_order,
            F.row_number() if has_repeats else F.rank(),
            look_back,
        )
        .join(F.broadcast(slice_stats.select(*slice_keys, "_borrowers")), slice_keys)
        .withColumn(SLICE, F.explode("_borrowers"))
        .select(*rows.columns)
    )
    all_rows = rows.withColumn(_IS_OVERLAP, F.lit(False)).union(
        overlap_rows.withColumn(_IS_OVERLAP, F.lit(True))
    )
    return all_rows.join(F.broadcast(slice_stats.drop("_borrowers")), slice_keys)


def _summarize_slices(
    rows: DataFrame, keys: tuple[str, ...], look_back: int
) -> DataFrame:
    """Return one row per non-empty slice (at most about MAX_PARTS) with statistics on the slices after it."""
    slice_sizes = (
        rows.groupBy(*keys, SLICE, TIMESTAMP)
        .count()
        .groupBy(*keys, SLICE)
        .agg(
            F.sum("count").alias("size"),
            F.min(TIMESTAMP).alias("start"),
            F.max(TIMESTAMP).alias("end"),
            F.min_by("count", TIMESTAMP).alias("at_start"),
        )
    )
    descending_window = Window.partitionBy(*keys).orderBy(F.desc(SLICE))
    cumulative_rows_at_start = F.sum("at_start").over(
        Window.partitionBy(*keys, "start").orderBy(F.desc(SLICE))
    )
    # A slice may hold a single row, so a row can fall within the lookback of up to ``look_back`` later slices.
    overlap_targets = F.collect_list(SLICE).over(
        descending_window.rowsBetween(-max(look_back, 1), -1)
    )
    slice_stats = slice_sizes.withColumn("at_start", cumulative_rows_at_start).select(
        *keys,
        SLICE,
        (F.sum("size").over(descending_window) - F.col("size")).alias("_rows_after"),
        F.lag("start").over(descending_window).alias("_next_timestamp"),
        F.lag("at_start").over(descending_window).alias("_rows_at_next_timestamp"),
        F.max("end").over(descending_window).alias("_series_end"),
        overlap_targets.alias("_borrowers"),
    )
    return rows.sparkSession.createDataFrame(slice_stats.toArrow())
