"""Helpers for running streaming jobs concurrently and restarting them on failure."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

StreamJob = Callable[..., StreamingQuery]


def with_restarts(job: StreamJob, max_restarts: int = 2) -> StreamJob:
    """Wrap ``job`` to await termination and restart from its checkpoint on failure, up to ``max_restarts`` times."""

    def run(*args: Any, **kwargs: Any) -> StreamingQuery:
        for _ in range(max_restarts):
            query = job(*args, **kwargs)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as exc:
                log.warning("restarting stream %s after %s", query.id, exc)
        query = job(*args, **kwargs)
        query.awaitTermination()
        return query

    return run


def run_concurrently(*writers: Callable[[], object]) -> None:
    """Run the writers concurrently. A failure does not cancel the others and is raised after all have finished."""
    with ThreadPoolExecutor(len(writers)) as executor:
        futures = [executor.submit(writer) for writer in writers]
    for future in futures:
        future.result()
