"""The model store: a Parquet table to which every training run adds one version."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spikewatch.errors import SettingsError
from spikewatch.operators.models import select_required_models
from spikewatch.schemas import (
    MODELS_SCHEMA,
    NAME,
    PORTABLE_MODELS_SCHEMA,
    to_ddl,
    require_columns,
)
from spikewatch.sources import commits, files

# Keep row groups small: each model is hundreds of kilobytes and readers decode a whole row group at once.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary#packed_nodes": False,
}


@dataclass(frozen=True)
class ModelStore:
    """Versioned models keyed by metric name. A published model supersedes only that metric's earlier models.

    Versions are published atomically, so scoring can read the store while training writes to it.
    """

    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        commits.complete_pending_commits(self.spark, self.path)
        names = files.list_entries(self.spark, self.path)
        return sorted(
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )

    def publish(self, models: DataFrame) -> int:
        """Publish models, in portable or packed format, as the latest version and return its number."""
        require_columns(
            models, PORTABLE_MODELS_SCHEMA.keys() - {"nodes"}, "the models to publish"
        )
        version = 0

        def write(folder: str) -> dict[str, str]:
            nonlocal version
            _write_models(models, folder)
            # Use timestamp-based versions so that runs for different batches can publish concurrently.
            version = max(time.time_ns() // 1000, max(self.versions(), default=0) + 1)
            return {"": f"version={version}"}

        commits.commit(self.spark, self.path, write)
        return version

    def read(self, *versions: int) -> DataFrame:
        """Read the models in the given versions, or in all versions if none are given."""
        folders = [
            f"{self.path}/version={version}" for version in versions or self.versions()
        ]
        if not folders:
            return self.spark.createDataFrame([], to_ddl(MODELS_SCHEMA)).limit(0)
        return (
            self.spark.read.schema(to_ddl(MODELS_SCHEMA))
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def prune(self, keep: int = 2) -> None:
        """Compact all but the latest ``keep`` versions into one, retaining only their still-current models.

        The old files move to the store's superseded folder, so run this between scoring runs.
        """
        if keep < 1:
            raise SettingsError("at least one version of the models must be kept")
        versions = self.versions()
        if len(versions) <= keep:
            return
        *obsolete_partitions, target_partition = (
            f"version={version}" for version in versions[:-keep]
        )
        old_models = self.read(*versions[:-keep])
        retained_models = select_required_models(
            old_models,
            old_models.select(NAME).subtract(self.read(*versions[-keep:]).select(NAME)),
        )

        def write(folder: str) -> dict[str, str]:
            _write_models(retained_models, folder)
            return {
                name: f"{target_partition}/{name}"
                for name in files.list_entries(self.spark, folder)
            }

        replaced_files = [
            f"{target_partition}/{name}"
            for name in files.list_entries(
                self.spark, f"{self.path}/{target_partition}"
            )
        ]
        commits.commit(
            self.spark, self.path, write, [*obsolete_partitions, *replaced_files]
        )


def _write_models(models: DataFrame, folder: str) -> None:
    columns = [
        name for name in MODELS_SCHEMA if name in models.columns and name != "version"
    ]
    models.select(*columns).write.options(**_PARQUET_OPTIONS).parquet(folder)
