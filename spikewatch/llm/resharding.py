"""Rebalance stored shards to new capacities with minimal data movement.

A minimum-cost flow from the old sizes to the new capacities determines how many bytes move between each pair
of shards. Blocks of documents are assigned to match those amounts, and only files containing a moved block
are rewritten. Text is never shuffled, and only block sizes are collected to the driver: a few hundred per
shard regardless of its size, which scales to a few thousand shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.errors import SettingsError
from spikewatch.llm.corpus import ROW, TEXT
from spikewatch.llm.shard_sets import ShardSet, hash_range, stored_size
from spikewatch.llm.transport import min_cost_flow
from spikewatch.operators.skew import broadcast_if_small
from spikewatch.sources import scratch

# Number of blocks per source shard, each covering a range of text hashes.
RANGES_PER_SHARD = 512
# Split any block that would exceed its target shard's capacity by more than this fraction.
TOLERANCE = 0.01

_BLOCK_KEYS = ("shard", "range", "part")


class Block(NamedTuple):
    shard: int
    range: int
    part: int
    n_bytes: int
    n_rows: int


@dataclass(frozen=True)
class ReshardResult:
    shards: ShardSet
    moved_bytes: int
    # Bytes that would move if documents could be split at any offset.
    least_bytes: int
    n_rewritten_files: int


def reshard(
    source_shards: ShardSet,
    capacities: Sequence[int] | int,
    output_dir: str,
    cost: Callable[[int, int], int] = lambda source, target: int(source != target),
) -> ReshardResult:
    """Reshard into a new directory, given per-shard capacities in bytes or a number of equal-sized shards.

    ``cost`` is the per-byte cost of moving data between two shards. Unaffected files stay in place and are
    shared by both shard sets; nothing is deleted.

    Sizes are measured with ``stored_size``. A shard can deviate from its capacity by about TOLERANCE, or by one
    document, for each shard it receives data from. Co-located identical texts stay together unless that would
    overfill a shard. All rows and columns are preserved intact, including null ids, duplicates, and null, empty
    or very long texts. Cost ties go to the lower shard index. An empty shard set stays empty.
    """
    n_targets = capacities if isinstance(capacities, int) else len(capacities)
    if n_targets < 1:
        raise SettingsError("there must be at least one shard")
    n_sources = 1 + max((file.shard for file in source_shards.files), default=0)
    with scratch.cleanup_scope():
        row_sizes = scratch.materialize(
            _with_range_and_size(source_shards.locate()).drop(ROW)
        )
        range_splits: dict[tuple[int, int], int] = {}
        blocks = _collect_blocks(row_sizes, range_splits)
        supply = np.zeros(n_sources, np.int64)
        for block in blocks:
            supply[block.shard] += block.n_bytes
        target_capacities = (
            np.full(n_targets, -(-supply.sum() // n_targets))
            if isinstance(capacities, int)
            else np.array(capacities)
        )
        flow = min_cost_flow(
            supply,
            target_capacities,
            np.array(
                [[cost(s, t) for t in range(n_targets)] for s in range(n_sources)]
            ),
        )

        tolerance_bytes = max(
            1.0, TOLERANCE * min(target_capacities[target_capacities > 0], default=0)
        )
        while True:
            assignments, oversized_blocks = _assign_target_shards(
                blocks, flow, tolerance_bytes
            )
            new_splits = {
                block[:2]: math.ceil(4 * block.n_bytes / tolerance_bytes)
                for block in oversized_blocks
            }
            if new_splits.keys() <= range_splits.keys():
                break
            range_splits = new_splits | range_splits
            blocks = _collect_blocks(row_sizes, range_splits)

        moves = {
            block: target
            for block, target in assignments.items()
            if target != block.shard
        }
        moves_df = _build_lookup_table(
            row_sizes,
            [(*block[:3], target) for block, target in moves.items()],
            (*_BLOCK_KEYS, "target"),
        )
        affected_files = (
            _with_range_part(row_sizes, range_splits)
            .join(moves_df, list(_BLOCK_KEYS))
            .select("file")
            .distinct()
        )
        affected_file_ids = {row.file for row in affected_files.collect()}

    rewrite_df = _with_range_part(
        _with_range_and_size(source_shards.locate(sorted(affected_file_ids))),
        range_splits,
    ).join(moves_df, list(_BLOCK_KEYS), "left")
    rewrite_df = rewrite_df.select(
        ROW, F.coalesce("target", "shard").alias("shard"), F.col("file").alias("run")
    )
    unchanged_files = [
        file
        for file_id, file in enumerate(source_shards.files)
        if file_id not in affected_file_ids
    ]
    moved_bytes = sum(block.n_bytes for block in moves)
    return ReshardResult(
        ShardSet.store(rewrite_df, output_dir, unchanged_files),
        moved_bytes,
        int(flow.sum() - flow.trace()),
        len(affected_file_ids),
    )


def _assign_target_shards(
    blocks: Sequence[Block], flow: np.ndarray, tolerance_bytes: float
) -> tuple[dict[Block, int], list[Block]]:
    """Return each block's target shard according to the flow, and the oversized blocks that should be split.

    Large blocks are assigned first, while capacity remains. The rest are assigned in hash order, preferring
    their current shard, so that moved blocks are adjacent and touch few files.
    """
    remaining_flow = [
        {int(target): int(outflow[target]) for target in np.flatnonzero(outflow)}
        for outflow in flow
    ]
    assignments, oversized_blocks = {}, []
    for block in sorted(
        blocks, key=lambda block: (-max(block.n_bytes, tolerance_bytes), block)
    ):
        quotas = remaining_flow[block.shard]
        candidates = [
            target
            for target in (block.shard, *quotas)
            if quotas.get(target, 0) >= block.n_bytes
        ]
        target = assignments[block] = (
            candidates[0] if candidates else max(quotas, key=quotas.get)
        )
        quotas[target] -= block.n_bytes
        if quotas[target] < -tolerance_bytes and block.n_rows > 1:
            oversized_blocks.append(block)
    return assignments, oversized_blocks


def _with_range_and_size(df: DataFrame) -> DataFrame:
    text = F.col(ROW)[TEXT]
    return df.withColumns(
        {"range": hash_range(text, RANGES_PER_SHARD), "n_bytes": stored_size(text)}
    )


def _with_range_part(
    df: DataFrame, range_splits: Mapping[tuple[int, int], int]
) -> DataFrame:
    """Add ``part``, the row's bucket within its hash range. Only ranges in ``range_splits`` have multiple buckets."""
    splits_df = _build_lookup_table(
        df,
        [(*key, n) for key, n in range_splits.items()],
        ("shard", "range", "n_parts"),
    )
    part = F.pmod(F.xxhash64("slot"), F.coalesce("n_parts", F.lit(1)))
    return df.join(splits_df, ["shard", "range"], "left").withColumn("part", part)


def _collect_blocks(
    row_sizes: DataFrame, range_splits: Mapping[tuple[int, int], int]
) -> list[Block]:
    totals = (
        _with_range_part(row_sizes, range_splits)
        .groupBy(*_BLOCK_KEYS)
        .agg(F.sum("n_bytes"), F.count("*"))
    )
    return list(map(Block._make, totals.collect()))


def _build_lookup_table(
    df: DataFrame, rows: Sequence[tuple[int, ...]], column_names: Sequence[str]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return broadcast_if_small(
        df.sparkSession.createDataFrame(
            pa.table(list(columns), names=list(column_names))
        ),
        len(rows),
    )
