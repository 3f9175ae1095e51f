"""Serialization for the two tree storage layouts of a model row.

The open layout stores one struct per node; values <= ``cut`` go from node n to 2n, all others to 2n+1.
The packed layout concatenates the two ``Forest`` arrays in NumPy's ``.npy`` format, so Spark transfers
one binary value instead of tens of thousands of structs. Its compact variant is compressed and stores
the forest's ``origin`` instead of its split thresholds. All formats preserve thresholds bit for bit.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spikewatch.operators.forest import Forest, SplitProvenance

_COMPACT_PREFIX = b"TIGHT1"
_RNG_STATE_BYTES = 16
_BINARY_FEATURE_BOUNDS = np.array([[0.0], [1.0]]).view(np.int64)


def serialize_forest(forest: Forest) -> bytes:
    return _serialize_arrays(_downcast_nodes(forest), forest.cuts)


def serialize_forest_compact(forest: Forest) -> bytes:
    """Like ``serialize_forest``, but much smaller: thresholds are random, while their bounds repeat and compress well."""
    if forest.origin is None or not np.array_equal(forest.redrawn_cuts(), forest.cuts):
        return serialize_forest(forest)
    rng_state = np.array(
        [list(value.to_bytes(_RNG_STATE_BYTES)) for value in forest.origin.generator],
        np.uint8,
    )
    # Compare bounds bitwise to distinguish 0.0 from -0.0. Bounds of binary features are implicit and not stored.
    features = forest.nodes[forest.nodes >= 0]
    bounds = forest.origin.extremes.view(np.int64)
    non_binary_features = np.unique(
        features[(bounds != _BINARY_FEATURE_BOUNDS).any(axis=0)]
    )
    values, indices = np.unique(
        bounds[:, np.isin(features, non_binary_features)].ravel(), return_inverse=True
    )
    arrays = (
        _downcast_nodes(forest),
        rng_state,
        non_binary_features,
        values,
        indices.astype(np.min_scalar_type(len(values))),
    )
    # Each array has few distinct values in random order, so give each its own Huffman table and skip LZ77 matching.
    compressor = zlib.compressobj(strategy=zlib.Z_HUFFMAN_ONLY)
    compressed = b"".join(
        compressor.compress(_serialize_arrays(array)) + compressor.flush(zlib.Z_BLOCK)
        for array in arrays
    )
    return _COMPACT_PREFIX + compressed + compressor.flush()


def read_forest(model: pa.StructScalar) -> Forest:
    """Deserialize the forest from a model row in either layout."""
    sample_size = model["sample_size"].as_py()
    if not model["packed_nodes"].is_valid:
        return _from_open_nodes(
            model["nodes"].values, model["feature_names"].values, sample_size
        )
    packed = model["packed_nodes"].as_py()
    if not packed.startswith(_COMPACT_PREFIX):
        return Forest(sample_size, *_deserialize_arrays(packed, 2))
    nodes, rng_state, non_binary_features, values, indices = _deserialize_arrays(
        zlib.decompress(packed.removeprefix(_COMPACT_PREFIX)), 5
    )
    features = nodes[nodes >= 0]
    bounds = _BINARY_FEATURE_BOUNDS.repeat(len(features), axis=1)
    bounds[:, np.isin(features, non_binary_features)] = values[indices].reshape(2, -1)
    provenance = SplitProvenance(
        tuple(map(int.from_bytes, rng_state)), bounds.view(np.float64)
    )
    return Forest(
        sample_size,
        nodes,
        Forest(sample_size, nodes, np.empty(len(features)), provenance).redrawn_cuts(),
    )


def to_open_nodes(forest: Forest, feature_names: Sequence[str]) -> pa.StructArray:
    """Convert a forest to the open layout, sorted by tree, then node."""
    is_split = forest.nodes >= 0
    tree_ids_by_level = [np.arange(forest.n_trees)]
    node_ids_by_level = [np.ones(forest.n_trees, np.int64)]
    for level in forest.levels()[:-1]:
        tree_ids_by_level.append(tree_ids_by_level[-1][is_split[level]].repeat(2))
        node_ids_by_level.append(
            (2 * node_ids_by_level[-1][is_split[level], None] + [0, 1]).ravel()
        )
    tree_ids = np.concatenate(tree_ids_by_level)
    node_ids = np.concatenate(node_ids_by_level)
    thresholds = np.zeros(len(is_split))
    thresholds[is_split] = forest.cuts

    order = np.argsort(tree_ids, kind="stable")
    nodes = forest.nodes[order].astype(np.int32)
    is_split = is_split[order]
    fields = {
        "tree": pa.array(tree_ids[order], pa.int32()),
        "node": pa.array(node_ids[order], pa.int32()),
        "feature": pa.array(feature_names, pa.string()).take(
            pa.array(nodes, mask=~is_split)
        ),
        "cut": pa.array(thresholds[order], mask=~is_split),
        "leaf_rows": pa.array(-nodes, mask=is_split),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _downcast_nodes(forest: Forest) -> np.ndarray:
    return forest.nodes.astype(np.min_scalar_type(-1 - np.abs(forest.nodes).max()))


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return stream.getvalue()


def _deserialize_arrays(data: bytes, n_arrays: int) -> list[np.ndarray]:
    stream = io.BytesIO(data)
    return [np.load(stream, allow_pickle=False) for _ in range(n_arrays)]


def _from_open_nodes(
    nodes: pa.StructArray, feature_names: pa.Array, sample_size: int
) -> Forest:
    """Build a forest from the open layout breadth-first, so input order and unreachable nodes do not matter."""
    tree_ids, node_ids = (
        nodes.field(name).to_numpy().astype(np.int64) for name in ("tree", "node")
    )
    feature_indices = pc.index_in(nodes.field("feature"), feature_names)
    node_values = pc.coalesce(
        feature_indices, pc.negate(nodes.field("leaf_rows"))
    ).to_numpy()
    node_keys = (tree_ids << 32) + node_ids
    key_order = node_keys.argsort()
    sorted_keys = node_keys[key_order]

    levels = [np.flatnonzero(node_ids == 1)]
    while len(splits := levels[-1][node_values[levels[-1]] >= 0]):
        left_child = sorted_keys.searchsorted(node_keys[splits] + node_ids[splits])
        levels.append(key_order[(left_child[:, None] + [0, 1]).ravel()])
    order = np.concatenate(levels)
    thresholds = nodes.field("cut").to_numpy(zero_copy_only=False)[order]
    return Forest(sample_size, node_values[order], thresholds[node_values[order] >= 0])
