"""Helpers for building small DataFrames and comparing results against DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spikewatch.schemas import POINTS_SCHEMA, SCORES_SCHEMA, Schema, to_ddl
from spikewatch.sources import files
from spikewatch.sources.tables import PartitionedTable

NOW = datetime(2024, 1, 31, tzinfo=UTC)


def hours_ago(hours: float) -> datetime:
    return NOW - timedelta(hours=hours)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Schema | str
) -> DataFrame:
    struct = StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def make_hourly_rows(
    name: str, values: Sequence[float | None], batch: str = "b", last: datetime = NOW
) -> list[tuple]:
    """Build one metric row per hour, ending at ``last``."""
    return [
        (last - timedelta(hours=len(values) - 1 - i), batch, name, value)
        for i, value in enumerate(values)
    ]


def make_points_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, POINTS_SCHEMA)


def make_scores_df(
    spark: SparkSession, rows: Iterable[tuple[datetime, str, float]]
) -> DataFrame:
    return make_df(
        spark,
        [(timestamp, name, 1 - score, score) for timestamp, name, score in rows],
        SCORES_SCHEMA,
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pandas()


@contextmanager
def crash_on_write(table: PartitionedTable, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or just ``after``) a write to the table, and assert that the block raises."""
    original_save = PartitionedTable._save

    def failing_save(self: PartitionedTable, *args: Any, **kwargs: Any) -> Any:
        result = (
            original_save(self, *args, **kwargs)
            if after or self.path != table.path
            else None
        )
        if self.path == table.path:
            raise RuntimeError("planned crash")
        return result

    with mock.patch.object(PartitionedTable, "_save", failing_save), pytest.raises(
        Exception, match="planned crash"
    ):
        yield


@contextmanager
def crash_in_swap(n_moves: int) -> Iterator[None]:
    """Inject a failure after ``n_moves`` file moves and assert that the block raises. The first move commits a write."""
    move_within = files.move_within
    remaining_moves = iter(range(n_moves))

    def failing_move_within(
        spark: SparkSession, directory: str, moves: Iterable[tuple[str, str]]
    ) -> None:
        for move in moves:
            if next(remaining_moves, None) is None:
                raise RuntimeError("planned crash")
            move_within(spark, directory, [move])

    with mock.patch.object(files, "move_within", failing_move_within), pytest.raises(
        Exception, match="planned crash"
    ):
        yield


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark SQL options. They are unset on exit, so previous values are not restored."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def list_data_files(table: PartitionedTable) -> set[Path]:
    return set(Path(table.path).glob(f"{table.partition}=*/**/*.parquet"))


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``data_dir``; ``tables`` adds or overrides tables by name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in tables:
                connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(field.type) or field.type == expected_field.type
        ), f"{field} != {expected_field}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert row == expected_row or _values_close(
            row, expected_row
        ), f"{row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, float | list)]
    floats = [
        x
        for value in row
        for x in (value if isinstance(value, list) else [value])
        if isinstance(x, float)
    ]
    return exact_keys, [float(f"{number:.9g}") for number in floats]


def _values_close(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, dict):
        return _values_close(list(ours.items()), list(theirs.items()))
    if isinstance(ours, list | tuple):
        return len(ours) == len(theirs) and all(map(_values_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
