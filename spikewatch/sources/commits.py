"""A recoverable commit protocol for plain Parquet tables.

Spark writes new files to a staging folder. A manifest of file moves is then placed in the table's PENDING
folder. This is the commit point: the next process to open the table completes any remaining moves.
Committed data is never deleted. Replaced files are archived in SUPERSEDED, which is never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from spikewatch.errors import WriteConflictError
from spikewatch.sources import files

# Spark's readers skip folders whose name starts with an underscore.
STAGING = "_staging"
PENDING = "_pending"
SUPERSEDED = "_superseded"

WriteFunction = Callable[[str], dict[str, str]]


def apply_commit(
    spark: SparkSession, table: str, name: str, moves: Sequence[tuple[str, str]]
) -> None:
    """Apply a commit, adding new files before archiving old ones so that even external readers never miss a row."""
    for is_superseded in (False, True):
        files.move_within(
            spark,
            table,
            [move for move in moves if move[1].startswith(SUPERSEDED) == is_superseded],
        )
    files.move_within(spark, table, [(f"{PENDING}/{name}", f"{STAGING}/{name}/moves")])


def commit(
    spark: SparkSession,
    table: str,
    write: WriteFunction,
    replaced: Collection[str] = (),
    finish: Callable = apply_commit,
) -> None:
    """Stage new files with ``write`` and commit them in place of the table's ``replaced`` paths.

    ``write`` returns a mapping from each staged path to its target in the table. All these paths are relative.
    ``finish`` applies the moves after the commit point.
    """
    commit_id = uuid.uuid4().hex
    staging_path = f"{STAGING}/{commit_id}"
    pending_path = f"{PENDING}/{commit_id}"
    try:
        moves = [
            (f"{staging_path}/data/{path}", target)
            for path, target in write(f"{table}/{staging_path}/data").items()
        ]
        moves += [
            (path, f"{SUPERSEDED}/{commit_id}/{path.replace('/', '-')}")
            for path in replaced
        ]
        files.write_text(spark, f"{table}/{staging_path}/moves", json.dumps(moves))
        complete_pending_commits(spark, table)
        if not all(files.exists(spark, f"{table}/{path}") for path in replaced):
            raise WriteConflictError(
                f"another writer has just replaced the same files of {table}; try again"
            )
        files.move_within(spark, table, [(f"{staging_path}/moves", pending_path)])
        finish(spark, table, commit_id, moves)
    finally:
        if not files.exists(spark, f"{table}/{pending_path}"):
            file_system, hadoop_path = files.resolve_hadoop_path(
                spark, f"{table}/{staging_path}"
            )
            file_system.delete(hadoop_path, True)


def complete_pending_commits(spark: SparkSession, table: str) -> None:
    """Complete any interrupted or in-progress commits. Moves are idempotent, so replaying them is safe."""
    for commit_id in files.list_entries(spark, f"{table}/{PENDING}"):
        with suppress(Py4JJavaError):
            apply_commit(
                spark,
                table,
                commit_id,
                json.loads(files.read_text(spark, f"{table}/{PENDING}/{commit_id}")),
            )
        if files.exists(spark, f"{table}/{PENDING}/{commit_id}"):
            raise OSError(f"cannot finish the change {table}/{PENDING}/{commit_id}")
