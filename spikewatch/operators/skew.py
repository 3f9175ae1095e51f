"""Skew handling: prevent a metric with a large share of the rows from overloading a single task.

For top-N queries per metric, the limit is applied before the shuffle. Otherwise, skewed metrics are
detected from a small random sample of the input. The sample only affects how rows are partitioned:
every row is processed, and results do not depend on which rows are sampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.schemas import NAME
from spikewatch.session import task_count

# Session config key and default for the target number of rows of a single metric per task (one "part").
PART_ROWS_SETTING = "spark.spikewatch.partRows"
DEFAULT_PART_ROWS = 100_000
# Session config key and default for the target number of rows per sort task, across all metrics.
TASK_ROWS_SETTING = "spark.spikewatch.taskRows"
DEFAULT_TASK_ROWS = 400_000
# Sampled rows per part. At this sample size, part sizes vary by about 20%.
SAMPLES_PER_PART = 32
# These two limits bound everything collected or broadcast here. A metric outside the top MAX_SKEWED_KEYS
# has less than 1/MAX_SKEWED_KEYS of the rows. If MAX_PARTS would be exceeded, the part size grows instead.
MAX_SKEWED_KEYS = 8_192
MAX_PARTS = 32_768
# Row limit for ``broadcast_if_small``, assuming a few fixed-width columns per row.
MAX_BROADCAST_ROWS = 500_000
# Maximum number of keys that ``shuffle_if_large`` allows Spark to broadcast (about 1 MB).
MAX_BROADCAST_KEYS = 10_000

PART = "_part"
GROUP_RANK = "_place"

Expansion = Callable[[DataFrame], DataFrame]


def get_rows_per_part(spark: SparkSession) -> int:
    return int(spark.conf.get(PART_ROWS_SETTING, str(DEFAULT_PART_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_sort_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to sort ``n_rows``, rounded up to a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * math.ceil(n_rows / get_rows_per_task(spark) / n_cores)


def sample_for_skew(rows: DataFrame, rows_per_part: int) -> tuple[DataFrame, int]:
    """Return a small random sample and the number of sampled rows that represent one part."""
    samples_per_part = min(SAMPLES_PER_PART, rows_per_part)
    return rows.sample(samples_per_part / rows_per_part, seed=0), samples_per_part


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough; larger ones use a shuffle join."""
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def shuffle_if_large(keys: DataFrame, n_keys: int) -> DataFrame:
    """Prevent a large key set from being broadcast. Spark estimates from file size, only 1-2 bytes per key."""
    return keys.hint("merge") if n_keys > MAX_BROADCAST_KEYS else keys


def filter_by_metric_names(
    rows: DataFrame, names: DataFrame, n_names: int
) -> DataFrame:
    """Semi-join ``rows`` to ``names`` on metric name without sorting, and without a shuffle if ``names`` is small.

    Without a hint, Spark would shuffle all rows before discovering that ``names`` is small.
    """
    if n_names <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(names), NAME, "left_semi")
    salting = Salting.of(rows)
    # Each task holds its names in memory, so scale the task count with the number of names.
    join_keys = [NAME, *salting.columns]
    n_tasks = task_count(rows.sparkSession) * math.ceil(n_names / MAX_BROADCAST_ROWS)
    salted_rows, salted_names = (
        df.repartition(n_tasks, *join_keys)
        for df in (salting.scatter(rows), salting.replicate(names))
    )
    return salted_rows.join(
        salted_names.hint("shuffle_hash"), join_keys, "left_semi"
    ).drop(PART)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank: Column,
    n: int,
) -> DataFrame:
    """Return the rows whose ``rank`` within their group is at most ``n``, with the rank in GROUP_RANK.

    If ``n`` is small (see ``can_push_down_window_limit``), Spark applies the limit before the shuffle, so
    each map task emits only ``n`` ranks for a skewed key. On clusters where the total would still exceed
    one part, an intermediate stage takes the top ``n`` within each group of map tasks.
    """

    def filter_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        group_rank = rank.over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return df.withColumn(GROUP_RANK, group_rank).filter(F.col(GROUP_RANK) <= n)

    n_tasks = task_count(rows.sparkSession)
    if n_tasks * n > get_rows_per_part(rows.sparkSession):
        grouped = rows.withColumn(
            "_task_group", F.spark_partition_id() % math.isqrt(n_tasks)
        )
        rows = filter_top_n(grouped, *keys, "_task_group").drop("_task_group")
    return filter_top_n(rows, *keys)


def can_push_down_window_limit(spark: SparkSession, n: int) -> bool:
    return n < int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


@dataclass(frozen=True)
class SkewedKeys:
    """Keys with enough rows to fill at least two parts, each with its ``n_parts``."""

    keys: pa.Table
    rows_per_part: int

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        expand: Expansion | None = None,
        rows_per_part: int | None = None,
    ) -> SkewedKeys | None:
        """Detect skewed keys in ``rows`` or in the output of ``expand``, which is applied only to the sample."""
        return cls.with_total(rows, keys, expand, rows_per_part)[0]

    @classmethod
    def with_total(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        expand: Expansion | None = None,
        rows_per_part: int | None = None,
    ) -> tuple[SkewedKeys | None, int]:
        """Like ``find``, but also return the estimated total row count (0 if it is less than two parts)."""
        target_rows = rows_per_part or get_rows_per_part(rows.sparkSession)
        sample, samples_per_part = sample_for_skew(rows, target_rows)
        groups = (expand(sample) if expand else sample).groupingSets(
            [list(keys), []], *keys
        )
        counts = groups.agg(
            F.count("*").alias("count"), F.grouping_id().alias("_level")
        )
        top_counts = counts.filter(f"count >= {2 * samples_per_part}").orderBy(
            F.desc("_level"), F.desc("count")
        )
        collected = (
            top_counts.limit(1 + MAX_SKEWED_KEYS).toArrow().drop_columns("_level")
        )
        n_rows = (
            collected["count"][0].as_py() * target_rows // samples_per_part
            if collected.num_rows
            else 0
        )
        skewed = collected[1:]
        if not skewed.num_rows:
            return None, n_rows
        sizes = [
            count / samples_per_part * target_rows
            for count in skewed["count"].to_pylist()
        ]
        rows_per_part = max(target_rows, math.ceil(sum(sizes) / MAX_PARTS))
        n_parts = pa.array(
            [max(1, int(size / rows_per_part)) for size in sizes], pa.int32()
        )
        return (
            cls(
                skewed.drop_columns("count").append_column("n_parts", n_parts),
                rows_per_part,
            ),
            n_rows,
        )

    def salting(self, spark: SparkSession, key: str = NAME) -> Salting:
        parts_by_key = (
            self.keys.group_by(key)
            .aggregate([("n_parts", "max")])
            .rename_columns({"n_parts_max": "n_parts"})
        )
        return Salting(
            spark.createDataFrame(parts_by_key),
            key,
            sum(parts_by_key["n_parts"].to_pylist()),
        )


@dataclass(frozen=True)
class Salting:
    """Salts the skewed values of a key (the metric name by default) for order-independent operations.

    ``parts`` holds ``n_parts`` for up to MAX_SKEWED_KEYS values, summing to ``n_heavy_parts``. Other values get one part.
    """

    parts: DataFrame | None = None
    key: str = NAME
    n_heavy_parts: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str = NAME,
        expand: Expansion | None = None,
        rows_per_part: int | None = None,
    ) -> Salting:
        skewed_keys = SkewedKeys.find(rows, [key], expand, rows_per_part)
        return (
            skewed_keys.salting(rows.sparkSession, key) if skewed_keys else cls(key=key)
        )

    @property
    def is_needed(self) -> bool:
        return self.parts is not None

    @property
    def columns(self) -> list[str]:
        """The salt columns added by ``scatter`` and ``replicate``; join or partition on these along with the key."""
        return [PART] if self.is_needed else []

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt. The salt is derived from a hash of the row, so task retries are deterministic."""
        return self._with_part(
            rows, F.expr("CAST(pmod(xxhash64(*), coalesce(n_parts, 1)) AS INT)")
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._with_part(
            rows, F.expr("explode(sequence(0, coalesce(n_parts, 1) - 1))")
        )

    def join(
        self,
        large_df: DataFrame,
        small_df: DataFrame,
        how: str = "inner",
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Run a salted join on the key, or ``on`` columns that include it. ``small_df`` should have few rows per key."""
        return (
            self.scatter(large_df)
            .join(self.replicate(small_df), [*(on or [self.key]), *self.columns], how)
            .drop(PART)
        )

    def _with_part(self, rows: DataFrame, salt: Column) -> DataFrame:
        if not self.is_needed:
            return rows
        return (
            rows.join(F.broadcast(self.parts), self.key, "left")
            .withColumn(PART, salt)
            .drop("n_parts")
        )
