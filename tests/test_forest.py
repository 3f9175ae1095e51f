"""Tests for Isolation Forest fitting, scoring and both storage layouts, without Spark."""

import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from spikewatch.operators.forest import (
    Forest,
    sample_indices,
    expected_depth,
    grow_forest,
)
from spikewatch.operators.model_layouts import (
    to_open_nodes,
    serialize_forest,
    serialize_forest_compact,
    read_forest,
)
from tests import naive_forest

VALUES = st.sampled_from(
    [0.0, 1.0, 1 + 2**-52, 5e-324, 1.7e308, -1.7e308]
) | st.floats(-9, 9)
MATRICES = arrays(
    np.float64, st.tuples(st.integers(1, 40), st.integers(1, 30)), elements=VALUES
)


def fit_test_forest(
    matrix, n_trees=20, sample_size=None, features_per_tree=None, bootstrap=False
):
    rng = np.random.default_rng(3)
    samples = sample_indices(
        rng, n_trees, len(matrix), sample_size or len(matrix), bootstrap
    )
    return grow_forest(matrix, samples, rng, features_per_tree or matrix.shape[1])


def make_mixed_matrix(n_rows):
    """Build a matrix with two heavy-tailed features, a constant, six one-hot columns and some duplicate rows."""
    rng = np.random.default_rng(5)
    one_hot = np.eye(6)[rng.integers(6, size=n_rows)]
    matrix = np.column_stack(
        [rng.standard_t(2, (n_rows, 2)).round(1), np.ones(n_rows), one_hot]
    )
    matrix[:3] = matrix[0]
    return matrix


def test_expected_depth():
    assert expected_depth(np.array([1, 2, 3, 256])) == pytest.approx(
        [0, 1, 1.2073924, 10.2447709]
    )


def test_hand_built_forest_returns_expected_scores():
    # One tree splits on feature 1 at 5, then on feature 0 at 0 in its right subtree. The other is a leaf with 4 rows.
    forest = Forest(
        sample_size=4, nodes=np.array([1, -4, -2, 0, -1, -1]), cuts=np.array([5.0, 0.0])
    )
    path_lengths = forest.mean_path_lengths(
        np.array([[9.0, 5.0], [0.0, 5.1], [math.inf, math.nan]])
    )
    assert path_lengths == pytest.approx([(2 + expected_depth(4)) / 2] * 3)
    assert forest.raw_scores(path_lengths) == pytest.approx(
        2 ** (-path_lengths / expected_depth(4))
    )


@pytest.mark.parametrize(
    ("n_rows", "sample_size", "features_per_tree", "bootstrap"),
    [(20, 20, 9, False), (90, 32, 9, False), (200, 16, 9, False), (30, 30, 4, True)],
)
def test_scores_match_reference_implementation(
    n_rows, sample_size, features_per_tree, bootstrap
):
    matrix = make_mixed_matrix(n_rows)
    forest, _ = fit_test_forest(matrix, 8000, sample_size, features_per_tree, bootstrap)
    trees = naive_forest.build_trees(
        matrix, 3000, sample_size, features_per_tree, bootstrap
    )
    errors = forest.raw_scores(
        forest.mean_path_lengths(matrix)
    ) - naive_forest.raw_scores(trees, sample_size, matrix)
    assert np.abs(errors).max() < 0.01
    assert np.sqrt(np.mean(errors**2)) < 0.004


@settings(deadline=None, max_examples=60, database=None)
@given(MATRICES)
def test_trees_partition_training_rows(matrix):
    forest, path_lengths = fit_test_forest(matrix)
    feature_names = [f"x_{i}" for i in range(matrix.shape[1])]
    nodes = to_open_nodes(forest, feature_names).to_pylist()
    assert nodes == sorted(nodes, key=lambda node: (node["tree"], node["node"]))
    trees = naive_forest.nodes_to_trees(nodes, feature_names)
    max_depth = math.ceil(math.log2(len(matrix)))
    assert len(trees) == 20
    for tree in trees:
        leaves = np.array(
            [naive_forest.find_leaf(tree, row) for row in matrix.tolist()]
        )
        for leaf, n_rows in tree.items():
            if isinstance(n_rows, int):
                rows = matrix[leaves == leaf]
                depth = leaf.bit_length() - 1
                assert len(rows) == n_rows >= 1
                assert depth == max_depth or (
                    depth < max_depth and (rows == rows[0]).all()
                )
    assert (path_lengths == forest.mean_path_lengths(matrix)).all()
    assert forest.raw_scores(path_lengths) == pytest.approx(
        naive_forest.raw_scores(trees, len(matrix), matrix), abs=1e-12
    )


@pytest.mark.parametrize("sample_size", [16, 64, 200])
def test_forest_is_independent_of_unsampled_rows_and_row_order(sample_size):
    matrix = make_mixed_matrix(200)
    samples = sample_indices(
        np.random.default_rng(1), 5, 200, sample_size, replace=False
    )
    unique_indices = np.unique(samples)
    expected_forest, _ = grow_forest(matrix, samples, np.random.default_rng(2), 9)
    reversed_indices = len(unique_indices) - 1 - unique_indices.searchsorted(samples)
    assert serialize_forest(
        grow_forest(
            matrix[unique_indices[::-1]], reversed_indices, np.random.default_rng(2), 9
        )[0]
    ) == serialize_forest(expected_forest)


def test_forest_round_trips_through_both_layouts():
    forest, _ = fit_test_forest(make_mixed_matrix(300), sample_size=256)
    feature_names = [f"x_{i}" for i in range(9)]
    common_fields = {"sample_size": 256, "feature_names": feature_names}
    packed_model = {**common_fields, "packed_nodes": serialize_forest(forest)}
    open_model = {
        **common_fields,
        "packed_nodes": None,
        "nodes": to_open_nodes(forest, feature_names).to_pylist(),
    }
    for model in (packed_model, open_model):
        assert serialize_forest(read_forest(pa.scalar(model))) == serialize_forest(
            forest
        )


def test_nan_and_infinite_features_are_treated_as_extreme_values():
    matrix = np.array([*np.linspace(0, 1, 50), math.nan, -math.inf])[:, None]
    forest, path_lengths = fit_test_forest(matrix, 100)
    assert np.isfinite(forest.cuts).all()
    assert set(path_lengths.argsort()[:2]) == {50, 51}


def test_only_features_with_more_than_two_values_are_sorted():
    matrix = make_mixed_matrix(200)
    with mock.patch.object(np, "argsort", side_effect=np.argsort) as argsort:
        fit_test_forest(matrix)
    assert [call.args[0].tolist() for call in argsort.call_args_list] == matrix.T[
        :2
    ].tolist()


def unpack_forest(packed_nodes, sample_size):
    return read_forest(
        pa.scalar({"sample_size": sample_size, "packed_nodes": packed_nodes})
    )


def test_compact_serialization_is_under_half_the_size_for_mostly_binary_features():
    matrix = np.column_stack([make_mixed_matrix(720), np.eye(24)[np.arange(720) % 24]])
    forest, _ = fit_test_forest(matrix, 100, sample_size=256)
    assert len(serialize_forest_compact(forest)) < len(serialize_forest(forest)) / 2
    assert serialize_forest(
        unpack_forest(serialize_forest_compact(forest), 256)
    ) == serialize_forest(forest)


@settings(deadline=None, max_examples=60, database=None)
@given(MATRICES)
def test_compact_serialization_is_lossless(matrix):
    forest, _ = fit_test_forest(matrix)
    assert serialize_forest(
        unpack_forest(serialize_forest_compact(forest), len(matrix))
    ) == serialize_forest(forest)


@pytest.mark.parametrize("n_rows", [256, 721, 2_500])
def test_bulk_scoring_matches_small_batch_tree_traversal(n_rows):
    forest, _ = fit_test_forest(make_mixed_matrix(720), 250, sample_size=256)
    matrix = make_mixed_matrix(n_rows)
    matrix[:100, 0], matrix[:3, 1] = forest.cuts[:100], [math.nan, math.inf, -math.inf]
    matrix[:, 3], matrix[:, 4] = 0.5, 0.25 + matrix[:, 4] / 2
    expected = np.concatenate(
        [forest.mean_path_lengths(chunk) for chunk in np.array_split(matrix, 40)]
    )
    with mock.patch.object(Forest, "_walk", side_effect=AssertionError):
        assert (forest.mean_path_lengths(matrix) == expected).all()


@pytest.mark.parametrize("n_rows", [256, 257, 600])
def test_leaf_counts_are_exact_when_all_but_one_row_exceed_split_threshold(n_rows):
    forest, _ = fit_test_forest(np.minimum(np.arange(n_rows), 1.0)[:, None], n_trees=1)
    assert forest.nodes.tolist() == [0, -1, 1 - n_rows]
