"""Isolation Forest training and scoring for a single metric (Liu, Ting and Zhou, ICDM 2008).

Spark has no built-in Isolation Forest, so this is the only component that runs in NumPy inside tasks.
Training and traversal are vectorized across all trees of a forest, one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

EULER_GAMMA = 0.5772156649

# Path lengths are summed as fixed-point integers in this unit, so scores do not depend on summation order.
_PATH_UNIT = 2.0**-40
# Number of (tree, row) pairs per traversal batch, sized to fit in the CPU cache.
_TRAVERSAL_BATCH_CELLS = 15_000
# Minimum row and (tree, row) pair counts at which bitset traversal (_sift) is faster than _walk.
_SIFT_FROM_ROWS, _SIFT_FROM_CELLS = 256, 40_000
# Bitset traversal limits: depth (a path must fit in one byte) and rows per block (bitsets take rows**2 bits).
_SIFT_DEPTH, _SIFT_ROWS = 8, 1_024
# Lookup table: entry 8 * byte + n is the position of that byte's n-th set bit (zero-based, LSB first).
_SET_BIT_POSITIONS = np.argsort(
    ~(np.arange(256)[:, None] >> np.arange(8)) & 1, kind="stable"
).ravel()

# After a block this large is freed, glibc retains freed memory, which avoids new page faults for each forest.
np.empty(16 << 20, np.uint8)


def expected_depth(n_rows: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    m = np.maximum(n_rows, 2.0)
    return np.where(
        np.greater(n_rows, 2),
        2 * (np.log(m - 1) + EULER_GAMMA) - 2 * (m - 1) / m,
        np.subtract(n_rows, 1.0),
    )


class SplitProvenance(NamedTuple):
    """Inputs needed to recompute split thresholds: the PCG64 state and increment, and each split's min and max."""

    generator: tuple[int, int]
    extremes: np.ndarray


@dataclass(frozen=True)
class Forest:
    """An Isolation Forest stored in breadth-first order: all roots, then the two children of each split.

    ``nodes`` holds the feature index for a split, or the negated row count for a leaf. ``cuts`` holds one
    threshold per split: values <= the threshold go to the left child, all others to the right.
    """

    sample_size: int
    nodes: np.ndarray
    cuts: np.ndarray
    origin: SplitProvenance | None = None

    @property
    def n_trees(self) -> int:
        return len(self.nodes) - 2 * len(self.cuts)

    def levels(self) -> list[slice]:
        """Return the slice of ``nodes`` for each depth."""
        levels = [slice(0, self.n_trees)]
        while n_splits := np.count_nonzero(self.nodes[levels[-1]] >= 0):
            levels.append(slice(levels[-1].stop, levels[-1].stop + 2 * n_splits))
        return levels

    def redrawn_cuts(self) -> np.ndarray:
        """Recompute the split thresholds from ``origin``."""
        bit_generator = np.random.PCG64(0)
        bit_generator.state = bit_generator.state | {
            "state": dict(zip(("state", "inc"), self.origin.generator))
        }
        slots = np.arange(self.n_trees)
        fractions = [np.empty(0)]
        for level in self.levels()[:-1]:
            is_split = self.nodes[level] >= 0
            split_indices = _take(is_split.cumsum() - 1, slots[is_split[slots]])
            # Each level draws its features, then its fractions. The raw stream is stable across NumPy versions.
            fractions.append(np.empty(len(split_indices)))
            fractions[-1][split_indices] = (
                bit_generator.random_raw(2 * len(split_indices))[len(split_indices) :]
                >> 11
            ) * 2.0**-53
            slots = np.concatenate([2 * split_indices, 2 * split_indices + 1])
        return _interpolate(*self.origin.extremes, np.concatenate(fractions))

    def mean_path_lengths(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's path length (leaf depth plus the leaf's ``expected_depth``), averaged over all trees."""
        levels = self.levels()
        by_feature = np.ascontiguousarray(_replace_non_finite(matrix).T)
        depth = np.repeat(
            np.arange(len(levels)), [level.stop - level.start for level in levels]
        )
        path_lengths = _path_units(depth, -np.minimum(self.nodes, 0, dtype=np.intp))
        is_large_input = (
            len(matrix) >= _SIFT_FROM_ROWS
            and len(matrix) * self.n_trees >= _SIFT_FROM_CELLS
        )
        if is_large_input and 0 < depth[-1] <= _SIFT_DEPTH:
            blocks = np.array_split(by_feature, -(-len(matrix) // _SIFT_ROWS), axis=1)
            totals = np.concatenate(
                [self._sift(block, levels, path_lengths) for block in blocks]
            )
        else:
            totals = self._walk(by_feature, levels, path_lengths)
        return totals * _PATH_UNIT / self.n_trees

    def raw_scores(self, mean_path_lengths: np.ndarray) -> np.ndarray:
        """Return anomaly scores in (0, 1]. Shorter paths give higher scores."""
        if self.sample_size == 1:
            return np.full(len(mean_path_lengths), 0.5)
        return np.exp2(-mean_path_lengths / expected_depth(self.sample_size))

    def _walk(
        self, by_feature: np.ndarray, levels: list[slice], path_lengths: np.ndarray
    ) -> np.ndarray:
        """Traverse the trees level by level and sum ``path_lengths`` over the leaves each row reaches."""
        n_rows = by_feature.shape[1]
        splits = np.flatnonzero(self.nodes >= 0)
        # Leaves point to themselves, so every row can take the same number of steps.
        feature_offsets = np.maximum(self.nodes, 0, dtype=np.intp) * n_rows
        thresholds = np.full(len(self.nodes), np.inf)
        left_child = np.arange(len(self.nodes))
        thresholds[splits], left_child[splits] = (
            self.cuts,
            self.n_trees + 2 * np.arange(len(splits)),
        )

        values = by_feature.ravel()
        rows = np.arange(n_rows)
        totals = np.zeros(n_rows, np.int64)
        trees_per_batch = max(1, _TRAVERSAL_BATCH_CELLS // n_rows)
        for start in range(0, self.n_trees, trees_per_batch):
            node_ids = np.arange(start, min(start + trees_per_batch, self.n_trees))[
                :, None
            ]
            for _ in levels[1:]:
                node_ids = _take(left_child, node_ids) + (
                    _take(values, _take(feature_offsets, node_ids) + rows)
                    > _take(thresholds, node_ids)
                )
            totals += _take(path_lengths, node_ids).sum(axis=0)
        return totals

    def _sift(
        self, by_feature: np.ndarray, levels: list[slice], path_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute the same result as ``_walk`` using a row bitset per node, processing 64 rows per operation.

        A row's branch decisions in a tree are encoded as a one-byte path code that identifies its leaf.
        """
        n_rows = by_feature.shape[1]
        n_trees = self.n_trees
        bitsets, bitset_indices = _build_split_bitsets(
            by_feature, self.nodes[self.nodes >= 0], self.cuts
        )
        node_rows = np.full((n_trees, bitsets.shape[1]), ~np.uint64(0))
        branch_bits = np.zeros((len(levels) - 1, *node_rows.shape), np.uint64)
        node_keys = [np.arange(n_trees) << _SIFT_DEPTH]
        split_offset = 0
        for depth, level in enumerate(levels[:-1]):
            splits = np.flatnonzero(self.nodes[level] >= 0)
            node_rows = node_rows.take(splits, axis=0)
            split_keys = _take(node_keys[-1], splits)
            right_rows = node_rows & bitsets.take(
                bitset_indices[split_offset : split_offset + len(splits)], axis=0
            )
            trees = split_keys >> _SIFT_DEPTH
            tree_starts = np.flatnonzero(np.append(True, trees[1:] != trees[:-1]))
            branch_bits[depth, trees[tree_starts]] = np.bitwise_or.reduceat(
                right_rows, tree_starts
            )
            node_rows = np.hstack([node_rows ^ right_rows, right_rows]).reshape(
                2 * len(splits), -1
            )
            node_keys.append(
                np.column_stack([split_keys, split_keys + (1 << depth)]).ravel()
            )
            split_offset += len(splits)

        path_codes, length_by_key = np.zeros((n_trees, n_rows), np.uint8), np.empty(
            n_trees << _SIFT_DEPTH, np.int64
        )
        for level_bits in branch_bits[::-1]:
            path_codes += path_codes
            path_codes += np.unpackbits(
                level_bits.view(np.uint8), axis=1, count=n_rows, bitorder="little"
            )
        length_by_key[np.concatenate(node_keys)] = path_lengths
        trees_per_batch = max(1, _TRAVERSAL_BATCH_CELLS // n_rows)
        tree_batches = (
            slice(start, start + trees_per_batch)
            for start in range(0, n_trees, trees_per_batch)
        )
        return sum(
            _take(length_by_key, node_keys[0][batch, None] + path_codes[batch]).sum(
                axis=0
            )
            for batch in tree_batches
        )


def sample_indices(
    rng: np.random.Generator, n_trees: int, population: int, size: int, replace: bool
) -> np.ndarray:
    """Sample ``size`` indices from ``range(population)`` for each tree."""
    if replace:
        return rng.integers(population, size=(n_trees, size))
    if size == population:
        return np.tile(np.arange(population), (n_trees, 1))
    if population > 8 * size:
        return np.array(
            [rng.choice(population, size, replace=False) for _ in range(n_trees)]
        )
    return rng.random((n_trees, population)).argpartition(size, axis=1)[:, :size]


def grow_forest(
    matrix: np.ndarray,
    samples: np.ndarray,
    rng: np.random.Generator,
    features_per_tree: int,
) -> tuple[Forest, np.ndarray | None]:
    """Fit one tree per list of row indices in ``samples``. Unsampled rows do not affect the result.

    If every tree samples every row once, the mean path lengths are a by-product of training and are also returned.
    """
    (n_rows, n_features), (n_trees, sample_size) = matrix.shape, samples.shape
    by_feature = np.ascontiguousarray(_replace_non_finite(matrix).T)
    codes = _RowCodes(by_feature)
    # Rows in a leaf read a trailing all-NaN sentinel feature. NaN fails both split comparisons, which drops them.
    values = np.append(by_feature, np.full(n_rows, np.nan))
    rows = samples.ravel()
    feature_masks = codes.bits_of(
        sample_indices(rng, n_trees, n_features, features_per_tree, replace=False)
    )
    rng_state = (
        rng.bit_generator.state["state"]
        if isinstance(rng.bit_generator, np.random.PCG64)
        else None
    )

    # ``rows`` holds the row indices of the active nodes, grouped by node. A slot is a node's index within its level.
    sizes = np.full(n_trees, sample_size)
    trees = np.arange(n_trees)
    slots = np.arange(n_trees)
    nodes, splits = [], [np.empty((3, 0))]
    totals = (
        np.zeros(n_rows, np.int64)
        if sample_size == n_rows and (samples == np.arange(n_rows)).all()
        else None
    )
    max_depth = (sample_size - 1).bit_length()
    for depth in range(max_depth + 1):
        level = np.empty(len(sizes), np.int32)
        level[slots] = -sizes
        nodes.append(level)
        is_split = np.zeros(len(sizes), bool)
        starts = sizes.cumsum() - sizes
        if depth < max_depth:
            varying_bits = codes.varying_bits(rows, starts) & _take(
                feature_masks, trees
            )
            is_split = varying_bits.any(axis=0)
        if totals is not None and not is_split.all():
            (leaf_sizes,), (leaf_rows,) = _filter_arrays(
                ~is_split, sizes
            ), _filter_arrays((~is_split).repeat(sizes), rows)
            np.add.at(
                totals, leaf_rows, _path_units(depth, leaf_sizes).repeat(leaf_sizes)
            )
        if not is_split.any():
            break

        feature = np.full(len(sizes), n_features)
        feature[is_split] = codes.pick_features(
            *_filter_arrays(is_split, varying_bits), rng
        )
        value_indices = (feature * n_rows).repeat(sizes)
        value_indices += rows
        sizes, trees, slots, starts, feature = _filter_arrays(
            is_split, sizes, trees, slots, starts, feature
        )
        level[slots] = feature
        split_params, is_left, is_right = _sample_splits(
            _take(values, value_indices), starts, rng
        )
        split_indices = _take(np.cumsum(level >= 0), slots) - 1
        split_order = np.empty_like(split_indices)
        split_order[split_indices] = np.arange(len(split_order))
        splits.append(_take(split_params, split_order))

        if depth + 1 < max_depth or totals is not None:
            rows = _take(
                rows, np.concatenate([*is_left.nonzero(), *is_right.nonzero()])
            )
        right_sizes = np.add.reduceat(
            is_right.view(np.uint8), starts, dtype=np.min_scalar_type(sample_size - 1)
        )
        sizes = np.concatenate([sizes - right_sizes, right_sizes])
        trees = np.concatenate([trees, trees])
        slots = np.concatenate([2 * split_indices, 2 * split_indices + 1])

    split_params = np.concatenate(splits, axis=1)
    provenance = (
        SplitProvenance((rng_state["state"], rng_state["inc"]), split_params[1:])
        if rng_state
        else None
    )
    forest = Forest(sample_size, np.concatenate(nodes), split_params[0], provenance)
    return forest, None if totals is None else totals * _PATH_UNIT / n_trees


class _RowCodes:
    """Each row's features encoded as dense ranks and bit-packed into 64-bit words.

    A feature varies within a node if and only if one of its bits does, so one OR and one AND reduction
    over the node's rows check all features at once.
    """

    def __init__(self, by_feature: np.ndarray):
        ranks = _dense_ranks(by_feature)
        fields, word, shift = [], 0, 0
        for width in (max_rank.bit_length() for max_rank in ranks.max(axis=1).tolist()):
            if shift + width > 63:
                word, shift = word + 1, 0
            fields.append((word, shift, ((1 << width) - 1) << shift))
            shift += width
        word_indices, shifts, masks = np.array(fields).T
        in_word = word_indices == np.arange(word + 1)[:, None]
        self.words = in_word @ (ranks << shifts[:, None])
        self._masks_by_word = in_word * masks
        self._low_bits = (in_word @ (masks & (masks >> 1)))[:, None]
        self._feature_at = np.zeros(64 * len(in_word), np.intp)
        for feature in np.flatnonzero(masks):
            self._feature_at[
                64 * word_indices[feature] + int(masks[feature]).bit_length() - 1
            ] = feature

    def bits_of(self, feature_sets: np.ndarray) -> np.ndarray:
        """Return the bitmask of each feature subset, with shape (n_words, n_sets)."""
        return _take(self._masks_by_word, feature_sets).sum(axis=2)

    def varying_bits(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the bits that differ among each node's rows, with shape (n_words, n_nodes)."""
        words = (_take(word, rows) for word in self.words)
        return np.array(
            [
                np.bitwise_or.reduceat(w, starts) ^ np.bitwise_and.reduceat(w, starts)
                for w in words
            ]
        )

    def pick_features(
        self, varying_bits: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample one non-constant feature per node, uniformly at random."""
        # Any set lower bit carries into the feature's top bit, leaving one indicator bit per varying feature.
        indicator_bits = (
            ((varying_bits & self._low_bits) + self._low_bits) | varying_bits
        ) & ~self._low_bits
        counts = np.bitwise_count(indicator_bits).sum(axis=0, dtype=np.intp)
        choices = counts - 1 - (rng.random(len(counts)) * counts).astype(np.intp)
        return _take(self._feature_at, _nth_set_bit(indicator_bits, choices))


def _nth_set_bit(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return the position of the ``n``-th set bit in each column of 64-bit words (zero-based, LSB first)."""
    word, position = words[0], np.zeros_like(n)
    for next_word in words[1:]:
        count = np.bitwise_count(word)
        should_skip = n >= count
        word = np.where(should_skip, next_word, word)
        n = n - count * should_skip
        position = position + 64 * should_skip
    for width in (32, 16, 8):
        count = np.bitwise_count(word & ((1 << width) - 1))
        should_skip = n >= count
        shift = width * should_skip
        word = word >> shift
        n = n - count * should_skip
        position = position + shift
    return position + _take(_SET_BIT_POSITIONS, 8 * (word & 255) + n)


def _dense_ranks(by_feature: np.ndarray) -> np.ndarray:
    """Return each value's zero-based dense rank within its feature. Most features are binary and need no sort."""
    is_above_min = by_feature > by_feature.min(axis=1, keepdims=True)
    is_between = is_above_min & (by_feature < by_feature.max(axis=1, keepdims=True))
    ranks = is_above_min.astype(np.int64)
    for feature in np.flatnonzero(is_between.any(axis=1)):
        order = np.argsort(by_feature[feature])
        sorted_values = _take(by_feature[feature], order)
        ranks[feature, order[1:]] = (sorted_values[1:] != sorted_values[:-1]).cumsum()
    return ranks


def _build_split_bitsets(
    by_feature: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row bitsets as 64-bit words and, for each split, the index of the bitset of rows above its threshold."""
    n_features, n_rows = by_feature.shape
    low = by_feature.min(axis=1)
    high = by_feature.max(axis=1)
    n_bytes = -(-n_rows // 64) * 8
    is_above_min = by_feature > low[:, None]
    # A threshold on a binary feature selects no rows, all rows, or the rows with the higher value.
    bitsets = [np.zeros((2 + n_features, n_bytes), np.uint8)]
    bitsets[0][1], bitsets[0][2:, : -(-n_rows // 8)] = 255, np.packbits(
        is_above_min, axis=1, bitorder="little"
    )
    bitset_indices = np.where(thresholds < _take(low, features), 1, 2 + features) * (
        thresholds < _take(high, features)
    )
    for feature in np.flatnonzero(
        (is_above_min & (by_feature < high[:, None])).any(axis=1)
    ):
        order = np.argsort(by_feature[feature])
        feature_splits = np.flatnonzero(features == feature)
        n_above = n_rows - _take(by_feature[feature], order).searchsorted(
            _take(thresholds, feature_splits), "right"
        )
        bitset_indices[feature_splits] = sum(map(len, bitsets)) + n_above
        row_bits = np.zeros((n_rows + 1, n_bytes), np.uint8)
        row_bits[np.arange(n_rows, 0, -1), order >> 3] = 1 << (order & 7)
        bitsets.append(
            np.bitwise_or.accumulate(row_bits.view(np.uint64)).view(np.uint8)
        )
    return np.concatenate(bitsets).view(np.uint64), bitset_indices


def _sample_splits(
    values: np.ndarray, starts: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample a uniform threshold per node. Return the stacked (threshold, min, max) and the left and right masks.

    Values that do not belong to any node must be NaN.
    """
    low = np.fmin.reduceat(values, starts)
    high = np.fmax.reduceat(values, starts)
    thresholds = _interpolate(low, high, rng.random(len(starts)))
    offsets = np.concatenate([[0], starts[1:], [len(values)]])
    row_thresholds = thresholds.repeat(offsets[1:] - offsets[:-1])
    return (
        np.array([thresholds, low, high]),
        values <= row_thresholds,
        values > row_thresholds,
    )


def _interpolate(low: np.ndarray, high: np.ndarray, fraction: np.ndarray) -> np.ndarray:
    """Linearly interpolate thresholds between ``low`` and ``high``. Stored models depend on this exact arithmetic."""
    threshold = low * (1 - fraction) + high * fraction
    return np.where((low <= threshold) & (threshold < high), threshold, low)


def _path_units(depth: np.ndarray | int, leaf_sizes: np.ndarray) -> np.ndarray:
    """Return fixed-point path lengths, using a lookup table when there are more leaves than possible leaf sizes."""
    if leaf_sizes.max() + 1 < len(leaf_sizes):
        return depth * int(1 / _PATH_UNIT) + _take(
            _path_units(0, np.arange(leaf_sizes.max() + 1)), leaf_sizes
        )
    return depth * int(1 / _PATH_UNIT) + np.rint(
        expected_depth(leaf_sizes) / _PATH_UNIT
    ).astype(np.int64)


def _replace_non_finite(matrix: np.ndarray) -> np.ndarray:
    """Clamp infinities to the finite float64 range and replace NaN with the maximum, so missing values sort last."""
    return (
        matrix
        if np.isfinite(matrix).all()
        else np.nan_to_num(matrix, nan=np.finfo(np.float64).max)
    )


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather along the last axis. Indices are always in range; ``wrap`` is used because it is the fastest mode."""
    return values.take(indices, axis=-1, mode="wrap")


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [_take(array, indices) for array in arrays]
