"""User-configurable settings for a batch of metrics, and their defaults."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import datetime
from enum import StrEnum
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from spikewatch.errors import SettingsError

# Sentinel that disables a rank limit, lookback or idle limit.
UNLIMITED = 2**31 - 1

# A Spark SQL string, or a function that takes the input tables (keyed by name) and the run time.
UserQuery = str | Callable[[Mapping[str, DataFrame], datetime], DataFrame]


class Stage(StrEnum):
    """The stages of a pipeline cycle, in execution order."""

    INGEST = "ingest"
    TRAIN = "train"
    SCORE = "score"
    ALERT = "alert"
    NOTIFY = "notify"


class StageLimits(NamedTuple):
    """Limits on a stage's input: the latest ``max_n`` ranks in the lookback window, excluding stale metrics."""

    max_n: int
    lookback_days: int
    max_idle_hours: int


class Destination(NamedTuple):
    """The warehouse dataset and tables that store a batch's points and scores."""

    dataset: str = "develop"
    metrics_table: str = "metrics"
    scores_table: str = "metrics_scored"


@dataclass(frozen=True)
class ForestParams:
    """Isolation Forest hyperparameters. ``max_samples`` and ``max_features`` take an int count or a float fraction."""

    n_estimators: int = 100
    max_samples: int | float = 256
    max_features: int | float = 1.0
    bootstrap: bool = False
    contamination: float = 0.1
    random_state: int | None = None

    def __post_init__(self) -> None:
        checks = {
            "n_estimators": _is_positive_int(self.n_estimators),
            "max_samples": _is_positive_int(self.max_samples)
            or _is_fraction(self.max_samples, 1.0),
            "max_features": _is_positive_int(self.max_features)
            or _is_fraction(self.max_features, 1.0),
            "bootstrap": isinstance(self.bootstrap, bool),
            "contamination": _is_fraction(self.contamination, 0.5),
            "random_state": self.random_state is None or type(self.random_state) is int,
        }
        invalid_params = [
            f"{name}={getattr(self, name)!r}"
            for name, valid in checks.items()
            if not valid
        ]
        if invalid_params:
            raise SettingsError(
                "model settings out of range: " + ", ".join(invalid_params)
            )

    def sample_size(self, n_rows: int) -> int:
        return _resolve_count(self.max_samples, n_rows)

    def features_per_tree(self, n_features: int) -> int:
        return _resolve_count(self.max_features, n_features)


@dataclass(frozen=True)
class BatchSettings:
    """Settings shared by all metrics in a batch. See the README for details of each."""

    metric_batch_name: str
    metric_batch_description: str = ""

    dataset: str = Destination().dataset
    metrics_table: str = Destination().metrics_table
    scores_table: str = Destination().scores_table

    metric_query: UserQuery | None = None
    ingest_every_minutes: int = 60
    ingest_mode: str = "append"

    model_type: str = "iforest"
    model_params: Mapping[str, Any] = field(
        default_factory=lambda: {"contamination": 0.05, "n_estimators": 250}
    )
    train_max_n: int = 720
    train_max_n_days_ago: int = 30
    train_max_idle_hours: int = 72

    feature_query: UserQuery | None = None
    preprocess_n_lags: int = 2
    preprocess_feature_hour_of_day: bool = True
    preprocess_feature_is_am: bool = True
    preprocess_feature_is_weekday: bool = True
    preprocess_feature_is_saturday: bool = False

    score_max_n: int = 1
    score_max_n_days_ago: int = 7
    score_max_idle_hours: int = 48
    score_fail_on_no_model: bool = True
    score_audit: bool = False

    alert_query: UserQuery | None = None
    alert_max_n: int = 72
    alert_max_n_days_ago: int = 7
    alert_max_idle_hours: int = 48
    alert_smooth_n: int = 3
    alert_status_threshold: float = 0.9
    alert_window_last_n: int = 1
    alert_min_observations: int = 14
    fail_on_alert: bool = False
    debug_alert_always: bool = False

    alert_subject_emoji: str = "🔥"
    alert_float_format: str = ""
    graph_symbol: str = "~"
    anomaly_symbol: str = "* "
    normal_symbol: str = "  "

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = getattr(self, setting.name)
            if setting.type == "int" and not (type(value) is int and value >= 0):
                raise SettingsError(
                    f"{setting.name} must be a whole number of at least 0, not {value!r}"
                )
        name_checks = (
            isinstance(name, str) and re.fullmatch(r"[A-Za-z0-9][\w-]*", name)
            for name in self.destination
        )
        if not all(name_checks) or self.metrics_table == self.scores_table:
            raise SettingsError(
                f"{self.destination} needs two different tables and names of letters, digits, _ and -"
            )

    @property
    def destination(self) -> Destination:
        return Destination(self.dataset, self.metrics_table, self.scores_table)

    def limits(self, stage: Stage) -> StageLimits:
        return {
            Stage.TRAIN: StageLimits(
                self.train_max_n, self.train_max_n_days_ago, self.train_max_idle_hours
            ),
            Stage.SCORE: StageLimits(
                self.score_max_n, self.score_max_n_days_ago, self.score_max_idle_hours
            ),
            Stage.ALERT: StageLimits(
                self.alert_max_n, self.alert_max_n_days_ago, self.alert_max_idle_hours
            ),
        }[stage]

    def scoring_all_points(self) -> BatchSettings:
        """Return a copy of these settings with all scoring limits disabled."""
        return replace(
            self,
            score_max_n=UNLIMITED,
            score_max_n_days_ago=UNLIMITED,
            score_max_idle_hours=UNLIMITED,
        )

    def forest_params(self) -> ForestParams:
        """Return the validated hyperparameters. Only training needs them, so only training rejects invalid ones."""
        if self.model_type != "iforest":
            raise SettingsError(
                f"model_type {self.model_type!r} is not supported; use 'iforest'"
            )
        params = {
            name: value
            for name, value in self.model_params.items()
            if (name, value) != ("max_samples", "auto")
        }
        return from_mapping(ForestParams, params)

    def model_refusal(self) -> str:
        """Return the validation error that prevents training, or an empty string if there is none."""
        try:
            self.forest_params()
        except SettingsError as error:
            return str(error)
        return ""


def hourly_batch(name: str, **overrides: Any) -> BatchSettings:
    """Build batch settings for metrics sampled about once an hour."""
    preset = {
        "preprocess_n_lags": 3,
        "alert_status_threshold": 0.8,
        "alert_max_idle_hours": 24,
    }
    return BatchSettings(name, **preset | overrides)


def daily_batch(name: str, **overrides: Any) -> BatchSettings:
    """Build batch settings for metrics sampled about once a day."""
    preset = {
        "ingest_every_minutes": 1440,
        "train_max_n": 180,
        "train_max_n_days_ago": 180,
        "score_max_n_days_ago": 14,
        "alert_max_n": 30,
        "alert_max_n_days_ago": 30,
    }
    return hourly_batch(name, **preset | overrides)


def from_mapping(settings_class: type, values: Mapping[str, Any]) -> Any:
    """Instantiate a settings class from user input, raising a SettingsError that lists any unknown keys."""
    unknown_keys = sorted(
        set(values) - {setting.name for setting in fields(settings_class)}
    )
    if unknown_keys:
        raise SettingsError(f"unknown settings: {unknown_keys}")
    return settings_class(**values)


def _is_positive_int(value: Any) -> bool:
    return type(value) is int and value > 0


def _is_fraction(value: Any, upper_bound: float) -> bool:
    return isinstance(value, float) and 0 < value <= upper_bound


def _resolve_count(setting: int | float, total: int) -> int:
    return (
        min(setting, total)
        if isinstance(setting, int)
        else max(1, int(setting * total))
    )
