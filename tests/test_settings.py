"""Tests for batch settings and model parameters."""

import json

import pytest

from spikewatch.errors import SettingsError
from spikewatch.settings import BatchSettings, ForestParams


@pytest.mark.parametrize(
    "params",
    [
        {"n_estimators": 0},
        {"n_estimators": 2.5},
        {"max_samples": 1.5},
        {"max_features": 0},
        {"bootstrap": "yes"},
        {"contamination": 0.0},
        {"contamination": 0.51},
        {"contamination": float("nan")},
        {"n_trees": 10},
    ],
)
def test_rejects_invalid_model_params(params):
    with pytest.raises(SettingsError, match=next(iter(params))):
        BatchSettings("b", model_params=params).forest_params()


def test_only_isolation_forests_are_supported():
    with pytest.raises(ValueError, match="not supported"):
        BatchSettings("b", model_type="knn").forest_params()


def test_rejects_negative_limits():
    with pytest.raises(SettingsError, match="alert_smooth_n"):
        BatchSettings("b", alert_smooth_n=-1)


def test_size_params_accept_counts_or_fractions():
    auto_params = BatchSettings(
        "b", model_params={"max_samples": "auto"}
    ).forest_params()
    assert [auto_params.sample_size(n) for n in (10, 1000)] == [10, 256]
    assert [
        ForestParams(max_samples=size).sample_size(100)
        for size in (1, 1.0, 0.25, 0.001)
    ] == [1, 100, 25, 1]
    assert [
        ForestParams(max_features=size).features_per_tree(38) for size in (0.5, 3, 99)
    ] == [19, 3, 38]
