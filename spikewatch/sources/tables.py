"""Partitioned Parquet tables with a declared schema.

Writes are atomic (see ``commits``), and replacing rows rewrites only the files that contain them.
Concurrent appends are safe, but only one writer at a time may replace rows in a given batch.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import product
from typing import Any, ClassVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spikewatch.errors import SettingsError, WriteConflictError
from spikewatch.functions.times import (
    as_utc,
    to_epoch_days,
    timestamp_literal,
    utc_date,
)
from spikewatch.functions.values import all_not_null
from spikewatch.operators.skew import shuffle_if_large
from spikewatch.schemas import (
    BATCH,
    DATE,
    NAME,
    TIMESTAMP,
    Schema,
    to_ddl,
    quote_identifier,
    require_types,
)
from spikewatch.sources import commits, files

WRITE_MODES = ("append", "truncate", "if_empty")
# A checksum of the batch name. Unlike the raw name, it distinguishes null from empty in partition paths.
BATCH_KEY = "batch_key"

# The folder name that Spark uses for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by the ``partition`` column and created on first write.

    ``by_batch`` adds a subpartition per batch, so writers of different batches never share a file.
    Writes reject nulls in ``required`` columns. The input may omit ``optional`` columns.
    ``append_new`` and ``merge`` evaluate their input more than once, so materialize expensive inputs first.
    """

    partition: ClassVar[str]

    spark: SparkSession
    path: str
    schema: Schema
    required: Collection[str] = ()
    optional: Collection[str] = ()
    by_batch: bool = False

    def partition_value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return F.col(self.partition)

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def partitions(self) -> dict[str, str]:
        """Map each existing partition value, as a string, to its folder name."""
        commits.complete_pending_commits(self.spark, self.path)
        names = files.list_entries(self.spark, self.path)
        return {
            _parse_partition_value(name): name
            for name in names
            if name.startswith(f"{self.partition}=")
        }

    def read_all(self) -> DataFrame:
        """Read all rows, including the partition column. The result is empty if the table does not exist yet."""
        return self._rows_in([""] if self.partitions() else [])

    def read_partitions(
        self, partitions: Iterable[Any], batch_names: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions, optionally filtered by batch, without listing files in other partitions."""
        values = list(map(str, partitions))
        if batch_names is None:
            return self._rows_in(self._folders(zip(values)))
        batch_keys = {str(zlib.crc32(name.encode())) for name in batch_names}
        folders = self._folders(
            product(values, batch_keys) if self.by_batch else zip(values)
        )
        return self._rows_in(folders).filter(F.col(BATCH).isin(list(batch_names)))

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``df`` would be written to."""
        return self._rows_in(self._folders_of(df))

    def write(self, df: DataFrame, mode: str = "append") -> int:
        """Add rows (``append``), overwrite the table (``truncate``) or populate an empty table (``if_empty``).

        Returns the number of rows added, as do the other write methods.
        """
        if mode not in WRITE_MODES:
            raise SettingsError(
                f"unknown write mode {mode!r}; use one of {WRITE_MODES}"
            )
        if mode == "if_empty" and not self.read_all().isEmpty():
            raise WriteConflictError(f"{self.path} already holds rows")
        if mode != "truncate":
            return self._save(df)
        if len(self.partitions()) < len(files.list_entries(self.spark, self.path)):
            raise WriteConflictError(
                f"{self.path} holds something other than a table partitioned by {self.partition}"
            )
        return self.replace_partitions(df, self.partitions())

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Append only rows whose keys are not already in the table, making the write idempotent."""
        if folders := self._folders_of(df):
            df = df.join(
                self._rows_in(folders).select(*keys).distinct(), list(keys), "left_anti"
            )
        return self._save(df)

    def merge(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Upsert ``df``, replacing all existing rows with matching keys."""
        return self.replace_rows(df, df.select(*keys))

    def replace_rows(self, df: DataFrame, delete_keys_df: DataFrame) -> int:
        """Delete rows matching ``delete_keys_df`` and insert ``df``. The key columns must determine the partition."""
        keys = delete_keys_df.columns
        affected_files = []
        partition_counts = self._places_of(delete_keys_df)
        delete_keys_df = shuffle_if_large(
            delete_keys_df, sum(partition_counts.values())
        )
        if folders := self._folders(partition_counts):
            affected_files = self._files_holding(delete_keys_df, folders)
        return self._save(
            df,
            affected_files,
            (
                self._rows_in(affected_files).join(delete_keys_df, keys, "left_anti")
                if affected_files
                else None
            ),
        )

    def replace_partitions(self, df: DataFrame, partitions: Iterable[Any]) -> int:
        """Overwrite ``partitions`` with ``df``, clearing any for which it has no rows."""
        return self._save(
            df, list(map(self._relative, self.read_partitions(partitions).inputFiles()))
        )

    def _stored_columns(self) -> Schema:
        return self.schema

    def _levels(self) -> dict[str, Column]:
        """Map each partition column to its expression, outermost first."""
        batch_partition = (
            {BATCH_KEY: F.crc32(F.col(BATCH).cast("binary"))} if self.by_batch else {}
        )
        return {self.partition: self.partition_value(), **batch_partition}

    def _folders(self, partition_specs: Iterable[Sequence[str]]) -> list[str]:
        """Return the existing folders for the given specs, each a partition value and an optional batch key."""
        partitions, folders = self.partitions(), []
        for value, *batch_key in (
            spec for spec in partition_specs if spec[0] in partitions
        ):
            folder = (
                f"{partitions[value]}/{BATCH_KEY}={batch_key[0] or _HIVE_DEFAULT_PARTITION}"
                if batch_key
                else partitions[value]
            )
            if not batch_key or files.exists(self.spark, f"{self.path}/{folder}"):
                folders.append(folder)
        return folders

    def _folders_of(self, df: DataFrame) -> list[str]:
        """Return the existing partition folders that ``df`` would be written to."""
        return self._folders(self._places_of(df))

    def _places_of(self, df: DataFrame) -> dict[tuple[str, ...], int]:
        """Count the rows of ``df`` per partition spec. Collects only one row per partition folder."""
        if not self.exists():
            return {}
        return {
            row[:-1]: row[-1]
            for row in df.groupBy(*map(_partition_to_string, self._levels().values()))
            .count()
            .collect()
        }

    def _files_holding(self, keys_df: DataFrame, folders: Sequence[str]) -> list[str]:
        """Return the files that contain a row matching ``keys_df``.

        Keys and paths are joined as hashes, a tenth of their size. A hash collision only adds an extra file.
        """
        column_types = self._stored_columns()
        file_path = F.col("_metadata.file_path")
        key_hash = F.xxhash64(
            *(
                F.col(quote_identifier(name)).cast(column_types[name])
                for name in keys_df.columns
            )
        ).alias("key")
        existing_df = self._scan(folders)
        key_hashes_df = keys_df.filter(all_not_null(*keys_df.columns)).select(key_hash)
        matched_df = existing_df.select(
            key_hash, F.xxhash64(file_path).alias("file")
        ).join(key_hashes_df, "key", "left_semi")
        paths_df = (
            existing_df.select(file_path)
            .distinct()
            .withColumn("file", F.xxhash64("file_path"))
        )
        matched_paths_df = paths_df.join(
            matched_df.select("file").distinct(), "file", "left_semi"
        )
        return [self._relative(row.file_path) for row in matched_paths_df.collect()]

    def _relative(self, file_uri: str) -> str:
        return "/".join(map(unquote, file_uri.split("/")[-2 - self.by_batch :]))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        columns = {
            **self._stored_columns(),
            **({BATCH_KEY: "bigint"} if self.by_batch else {}),
        }
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{path}" for path in paths))

    def _rows_in(self, paths: Sequence[str]) -> DataFrame:
        """Read the given folders or files, relative to the table root."""
        columns = self._stored_columns()
        if not paths:
            return self.spark.range(0).selectExpr(
                *(
                    _typed_null_expr(name, data_type)
                    for name, data_type in columns.items()
                )
            )
        return self._scan(paths).select(*columns)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema. A null in a required column fails the write before it commits."""
        input_schema = {
            name: data_type
            for name, data_type in self.schema.items()
            if name in df.columns or name not in self.optional
        }
        require_types(df, input_schema, f"the input for {self.path}")

        def build_column_expr(name: str) -> str:
            if name not in input_schema:
                return _typed_null_expr(name, self.schema[name])
            if name in self.required:
                return f"coalesce({name}, raise_error('{name} must not be null')) AS {name}"
            return quote_identifier(name)

        return df.selectExpr(*map(build_column_expr, self.schema))

    def _save(
        self,
        df: DataFrame,
        replaced_files: Collection[str] = (),
        retained_df: DataFrame | None = None,
    ) -> int:
        """Write ``df`` and ``retained_df`` in place of ``replaced_files``. A small partition is written as one file."""
        observation = Observation()
        partition_exprs = self._levels()
        df = self._conformed(df).withColumn("_is_added", F.lit(True))
        if retained_df is not None:
            df = df.unionByName(
                retained_df.select(*self.schema, F.lit(False).alias("_is_added"))
            )
        # The batch name is constant within a batch subpartition, so sorting by it would only slow each comparison.
        sort_candidates = (
            (NAME, TIMESTAMP) if self.by_batch else (BATCH, NAME, TIMESTAMP)
        )
        sort_columns = [
            name
            for name in sort_candidates
            if name in self.schema and name not in partition_exprs
        ]
        output_df = (
            df.withColumns(partition_exprs)
            .hint("rebalance", *partition_exprs)
            .observe(observation, F.count_if("_is_added").alias("rows"))
            .drop("_is_added")
            .sortWithinPartitions(*partition_exprs, *sort_columns)
        )

        def write_files(folder: str) -> dict[str, str]:
            output_df.write.parquet(folder, partitionBy=list(partition_exprs))
            return {
                path: path
                for path in files.list_entries(
                    self.spark, folder, len(partition_exprs) + 1
                )
            }

        self._commit(write_files, replaced_files)
        return observation.get["rows"]

    def _commit(
        self, write_fn: commits.WriteFunction, replaced_files: Collection[str]
    ) -> None:
        commits.commit(self.spark, self.path, write_fn, replaced_files)


@dataclass(frozen=True)
class DatePartitionedTable(PartitionedTable):
    """A table partitioned by the UTC date of ``time_column``."""

    partition: ClassVar[str] = DATE

    time_column: str = TIMESTAMP

    def partition_value(self) -> Column:
        return utc_date(self.time_column)

    def days(self) -> dict[int, str]:
        """Return the existing partition dates, keyed by days since the epoch."""
        return {to_epoch_days(day): day for day in self.partitions() if day}

    def read(
        self,
        since: datetime,
        until: datetime | None = None,
        batch_names: Collection[str] | None = None,
    ) -> DataFrame:
        """Read rows from ``since`` to ``until``, inclusive. Other partitions are pruned before listing files."""
        if since is None:
            raise SettingsError(
                f"reading {self.path} needs a lower time bound; read_all() scans the whole history"
            )
        first_day, last_day = (
            bound and to_epoch_days(as_utc(bound).date()) for bound in (since, until)
        )
        days = [
            day
            for epoch_day, day in self.days().items()
            if first_day <= epoch_day and (last_day is None or epoch_day <= last_day)
        ]
        timestamp = F.col(self.time_column)
        df = self.read_partitions(days, batch_names).filter(
            timestamp >= timestamp_literal(since)
        )
        return df if until is None else df.filter(timestamp <= timestamp_literal(until))

    def _stored_columns(self) -> Schema:
        return {**self.schema, DATE: "date"}


@dataclass(frozen=True)
class BatchPartitionedTable(PartitionedTable):
    """A table partitioned by batch name."""

    partition: ClassVar[str] = BATCH

    def _rows_in(self, paths: Sequence[str]) -> DataFrame:
        # Spark reads an empty partition value back as null.
        return super()._rows_in(paths).fillna({BATCH: ""})


@dataclass(frozen=True)
class MetricPartitionedTable(PartitionedTable):
    """A table partitioned by a hash of the metric name, for rows with no natural partition date."""

    partition: ClassVar[str] = "name_bucket"

    n_buckets: int = 16

    def partition_value(self) -> Column:
        return F.pmod(F.hash(NAME), F.lit(self.n_buckets))

    def _stored_columns(self) -> Schema:
        return {**self.schema, self.partition: "int"}


def _partition_to_string(partition: Column) -> Column:
    """Cast a partition value to a string. Null maps to the empty string because they share a folder."""
    return F.coalesce(partition.cast("string"), F.lit(""))


def _parse_partition_value(folder: str) -> str:
    value = unquote(folder.partition("=")[2])
    return "" if value == _HIVE_DEFAULT_PARTITION else value


def _typed_null_expr(name: str, data_type: str) -> str:
    return f"CAST(NULL AS {data_type}) AS {quote_identifier(name)}"
