"""Utilities for processing Arrow batches in small chunks to bound per-task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Tool = TypeVar("Tool")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Tool], source: Any
) -> Callable[[], Tool]:
    """Return a getter for a resource that is built once per Python worker and shared across tasks.

    ``source`` is broadcast and should be a few megabytes at most.
    """
    cache = spark.sparkContext.broadcast({"source": source})

    def get_resource() -> Tool:
        if "tool" not in cache.value:
            cache.value["tool"] = factory(cache.value["source"])
        return cache.value["tool"]

    return get_resource


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches about every ``target_size`` bytes or list elements of ``column``. Rows are never split."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
        )
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows sorted by a numeric key, splitting only at key boundaries. Callers must bound group sizes."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        if last_group_start or buffer and buffer[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, or empty bytes for a null."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def concat_with_offsets(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and an offsets array: the start of each text, then the total length."""
    texts = list(texts)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
