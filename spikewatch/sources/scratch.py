"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spikewatch.errors import SettingsError
from spikewatch.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_process_exit_stack = ExitStack()
atexit.register(_process_exit_stack.close)
_cleanup_stack: ContextVar[ExitStack] = ContextVar(
    "scratch_cleanups", default=_process_exit_stack
)


def create_persistent_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named folder for results that other programs will read."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/spikewatch-{purpose}-{uuid.uuid4().hex}"
    files.make_folder(spark, path)
    return path


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named folder, deleted when the enclosing ``cleanup_scope`` ends or otherwise at process exit."""
    path = create_persistent_folder(spark, purpose)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)

    def delete_folder() -> None:
        with suppress(Py4JError, ConnectionError):
            file_system.delete(hadoop_path, True)

    _cleanup_stack.get().callback(delete_folder)
    return path


@contextmanager
def cleanup_scope() -> Iterator[None]:
    """Delete the temp folders created in this block on exit, so that they do not accumulate in long-running jobs."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


class MaterializedUnion:
    """A Parquet-backed union that a loop can append to without growing the query plan."""

    def __init__(self, spark: SparkSession, schema: StructType | str):
        self._spark = spark
        self._schema = schema
        self._path = create_temp_folder(spark, "rows")

    def append(self, df: DataFrame) -> None:
        df.write.parquet(self._path, mode="append")

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(self._path)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a temp folder and read it back, using ``spark`` if given.

    This truncates the lineage and lets Spark plan downstream joins from the actual data size.
    """
    materialized = MaterializedUnion(spark or df.sparkSession, df.schema)
    materialized.append(df)
    return materialized.read()


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise SettingsError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
