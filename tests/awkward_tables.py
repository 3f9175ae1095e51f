"""Small input tables covering edge cases. All data, including malformed strings, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from spikewatch.operators.features import feature_names
from spikewatch.settings import BatchSettings
from spikewatch.sources.inputs import INPUT_SCHEMAS
from tests import naive_forest
from tests.helpers import NOW, hours_ago

SPECIAL_CHARS_NAME = 'it\'s <b>&"${bold}"\\ 100% é😀'

_NODE_FIELD_TYPES = {
    "tree": pa.int32(),
    "node": pa.int32(),
    "feature": pa.string(),
    "cut": pa.float64(),
    "leaf_rows": pa.int32(),
}
_ARROW_TYPES = {
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
    "params": pa.struct({"contamination": pa.float64(), "n_estimators": pa.int32()}),
    INPUT_SCHEMAS["metric_models"]["nodes"]: pa.list_(pa.struct(_NODE_FIELD_TYPES)),
}
_BATCH_CONFIG_SCHEMA = {
    "metric_batch_name": "string",
    "metric_batch_description": "string",
    "ingest_every_minutes": "int",
    "model_type": "string",
    "model_params": "params",
    **dict.fromkeys(
        (
            "train_max_n",
            "train_max_n_days_ago",
            "train_max_idle_hours",
            "preprocess_n_lags",
        ),
        "int",
    ),
    **{
        f"preprocess_feature_{name}": "boolean"
        for name in ("hour_of_day", "is_am", "is_weekday")
    },
    **{
        f"{stage}_max_{limit}": "int"
        for stage in ("score", "alert")
        for limit in ("n", "n_days_ago", "idle_hours")
    },
    "alert_smooth_n": "int",
    "alert_status_threshold": "double",
    **dict.fromkeys(("alert_window_last_n", "alert_min_observations"), "int"),
    **dict.fromkeys(("fail_on_alert", "debug_alert_always"), "boolean"),
}
_SCHEMAS = {
    **INPUT_SCHEMAS,
    "batch_configs": _BATCH_CONFIG_SCHEMA,
    "events": {**INPUT_SCHEMAS["events"], "ts": "timestamp_ntz"},
    "orders": {
        "o_custkey": "bigint",
        "o_totalprice": "double",
        "o_orderdate": "timestamp_ntz",
    },
    "customer": {"c_custkey": "bigint", "c_nationkey": "int"},
    "nation": {"n_nationkey": "int", "n_name": "string"},
}
_ONE_MICROSECOND = timedelta(microseconds=1)
_PRE_EPOCH_TIMESTAMP = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    points = _points(rng)
    tables = {
        "metric_points": points,
        "metric_scores": _generate_scores(rng, points),
        "metric_models": _generate_models(
            rng, sorted({name for _, _, name, _ in points if name is not None})
        ),
        "metric_feed": _generate_feed_rows(rng),
        "app_events": _generate_app_events(rng),
        "table_loads": _generate_table_loads(rng),
        "ratio_definitions": _make_ratio_definitions(),
        "batch_configs": _make_batch_configs(),
        **_generate_shop_tables(rng),
        "metric_incidents": _generate_incidents(random.Random(8)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    typed_columns = zip(_SCHEMAS[name].items(), zip(*rows))
    columns = {
        column: pa.array(values, _ARROW_TYPES[data_type])
        for (column, data_type), values in typed_columns
    }
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def config_row(name: str, **settings: object) -> tuple:
    return tuple(map({"metric_batch_name": name, **settings}.get, _BATCH_CONFIG_SCHEMA))


def _points(rng: random.Random) -> list[tuple]:
    def make_series(
        batch: str | None,
        name: str | None,
        count: int,
        step_hours: float = 1,
        idle_hours: float = 0,
    ) -> list:
        rows = []
        for age in range(count):
            timestamp = hours_ago(idle_hours + age * step_hours)
            for _ in range(1 if age < 6 else rng.choice([0] + [1] * 16 + [2, 3])):
                is_invalid = age >= 6 and rng.random() < 0.02
                value = (
                    rng.choice([None, math.nan, math.inf])
                    if is_invalid
                    else round(rng.gauss(3, 4), 3)
                )
                rows += [(timestamp, batch, name, value)] * rng.choice([1] * 12 + [2])
        return rows

    hourly_batch = "ops_hourly"
    other_batches = ("debug", "no/lags=%", "strict", "", "unlisted", "negative")
    return [
        *make_series(hourly_batch, "gateway.requests_1h", 1100, step_hours=1 / 180),
        *make_series(hourly_batch, "gateway.requests_1h", 200, idle_hours=8),
        *(
            row
            for name in ("plain", "Plain", "plain ", "", SPECIAL_CHARS_NAME, "shared")
            for row in make_series(hourly_batch, name, 50)
        ),
        *make_series(hourly_batch, "long", 190, step_hours=4),
        *make_series(hourly_batch, "sparse", 22, step_hours=12),
        *make_series(hourly_batch, "future", 30, idle_hours=-3),
        *(
            row
            for idle in (24.99, 25, 48.99, 49, 72.99, 73)
            for row in make_series(hourly_batch, f"idle {idle}", 20, 1, idle)
        ),
        *make_series(hourly_batch, "four points", 4),
        *make_series(hourly_batch, "five points", 5),
        *[(hours_ago(age), hourly_batch, "constant", -0.004) for age in range(20)],
        *make_series(hourly_batch, "copied", 30),
        *[(NOW, hourly_batch, "copied", 7.0)] * 400,
        *make_series(hourly_batch, "disputed", 30),
        *[(hours_ago(1), hourly_batch, "disputed", float(i)) for i in range(200)],
        *(
            row
            for name in ("daily", "daily too", "shared")
            for row in make_series("growth_daily", name, 200, 24, 17.5)
        ),
        *make_series(
            "growth_daily", "daily burst", 130, step_hours=0.25, idle_hours=168
        ),
        *make_series("growth_daily", "daily burst", 130, step_hours=0.25),
        *(
            row
            for batch in other_batches
            for row in make_series(batch, f"in {batch}", 40)
        ),
        *make_series("strict", "plain", 40),
        *make_series(None, "gateway.requests_1h", 5),
        *make_series(hourly_batch, None, 20),
        (None, hourly_batch, "plain", 1.0),
        (_PRE_EPOCH_TIMESTAMP, hourly_batch, "plain", 1.0),
        *[
            (NOW, "unlisted", name, value)
            for name, value in (("huge", 1e308), ("tiny", 1e-308), ("zero", 0.0))
        ],
    ]


def _generate_scores(rng: random.Random, points: list[tuple]) -> list[tuple]:
    rows = []
    for timestamp, name in sorted(
        {
            (timestamp, name)
            for timestamp, _, name, _ in points
            if None not in (timestamp, name)
        }
    ):
        is_high = (
            name in ("sparse", "copied")
            or math.sin((NOW - timestamp).total_seconds() / 9000 + 1) > -0.3
        )
        for _ in range(rng.choice([0] + [1] * 10 + [2, 4])):
            score = rng.randint(54 if is_high else 0, 64) / 64
            rows.append(
                (
                    timestamp + _ONE_MICROSECOND * (rng.random() < 0.02),
                    name,
                    1 - score,
                    score,
                )
            )
    return [
        *rows,
        (NOW, "no such metric", 0.5, 0.5),
        *[(NOW, "copied", 0.0, 1.0)] * 150,
    ]


def _generate_models(rng: random.Random, metric_names: list[str]) -> list[tuple]:
    np_rng, rows = np.random.default_rng(7), []
    model_ids = rng.sample(range(10**15, 10**15 + 1000), 200)
    for name in [*(name for name in metric_names if name != "Plain"), "no such metric"]:
        for version in range(1 if name == "sparse" else 3):
            n_lags = 5 if name == "plain " else rng.randint(0, 3)
            columns = list(feature_names(BatchSettings("", preprocess_n_lags=n_lags)))
            columns = rng.sample(columns[:-1], len(columns) - 1)
            sample_size = 1 if name == "constant" else rng.choice([2, 16, 40])
            matrix = np.column_stack(
                [
                    (
                        np_rng.normal(0, 5, sample_size)
                        if "diff" in x
                        else np_rng.integers(2, size=sample_size)
                    )
                    for x in columns
                ]
            )
            trees = naive_forest.build_trees(matrix, 5, sample_size)
            scores = naive_forest.raw_scores(trees, sample_size, matrix)
            nodes = naive_forest.trees_to_nodes(trees, columns)
            nodes.append({"tree": 0, "node": 2**30, "leaf_rows": 3})
            rng.shuffle(nodes)
            trained_at = hours_ago(24 * (version // 2) - 2)
            rows.append(
                (
                    model_ids.pop(),
                    name,
                    trained_at,
                    columns,
                    sample_size,
                    scores.min(),
                    scores.max(),
                    nodes,
                )
            )
    return rows


def _generate_incidents(rng: random.Random) -> list[tuple]:
    metric_names = ["gateway.requests_1h"] * 3 + [
        "plain",
        "plain ",
        "shared",
        "disputed",
        "daily",
        "",
        "no such metric",
        None,
    ]
    rows = [
        (-1, "long", hours_ago(100), None, None),
        (-2, "gateway.requests_1h", hours_ago(3), None, "drop"),
    ]
    for incident_id in range(80):
        start = _random_timestamp(rng, rng.choice([6, 60]))
        duration = rng.choice(
            [
                timedelta(0),
                -_ONE_MICROSECOND,
                _ONE_MICROSECOND,
                timedelta(minutes=45),
                timedelta(hours=3),
            ]
        )
        rows.append(
            (
                incident_id,
                rng.choice(metric_names),
                start,
                (start or NOW) + duration,
                rng.choice(["spike", ""]),
            )
        )
    return rows


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    valid_timestamps = [
        "2024-01-30T05:00:00+00:00",
        " 2024-01-30 23:00:00 ",
        "2024-01-31T00:00:00Z",
    ]
    valid_timestamps += ["2024-01-30T06:00:00-18:00"]
    valid_timestamps += [
        "2024-01-29 10:30:00.5+05:30",
        "2024-02-29 01:02:03.123456",
        "2024-03-10 02:30:00",
    ]
    invalid_timestamps = [
        None,
        "",
        "2024-01-30",
        "2023-02-29 00:00:00",
        "2024-01-30 24:00:00",
        "2024-01-30 23:59:60",
    ]
    invalid_timestamps += ["2024-01-30 05:00:00+18:01", "2024-01-30 05:00:00.1234567"]
    invalid_timestamps += ["2024-01-30 05:00:00\n", "2024-01-30t05:00:00"]
    values = ["1", " -2.50 ", "+.5", "5.", "1E3", "1e999", "1e-999"]
    values += ["1,234.00", "12 ms", "NaN", "1d", "0x10", "٣", "7\n", ".", None]
    return [
        (
            1000 - i,
            hours_ago(rng.randint(0, 3)),
            rng.choice(valid_timestamps * 3 + invalid_timestamps),
            rng.choice(["ops_hourly"] * 12 + [" ops_hourly", "\t", " ", None]),
            rng.choice(
                ["plain", "plain ", "copied", "new", SPECIAL_CHARS_NAME] * 3
                + ["", "  ", None]
            ),
            rng.choice(values),
        )
        for i in range(400)
    ]


def _random_timestamp(rng: random.Random, lookback_hours: int) -> datetime | None:
    """Return a random timestamp, often on or just before a 15-minute boundary, or occasionally None."""
    boundary = hours_ago(rng.randint(-8, 4 * lookback_hours) / 4)
    return rng.choice(
        [boundary] * 8
        + [boundary - _ONE_MICROSECOND, boundary + timedelta(minutes=7)] * 8
        + [None]
    )


def _generate_app_events(rng: random.Random) -> list[tuple]:
    event_types = ["pageview", "api_call"] * 4 + [
        "purchase",
        "signup",
        "churn",
        "error",
        "Pageview",
        "",
        None,
    ]
    rows = []
    for event_id in range(1500):
        timestamp = _random_timestamp(rng, 200) if event_id else _PRE_EPOCH_TIMESTAMP
        row = (
            event_id,
            timestamp,
            (timestamp or NOW)
            + timedelta(minutes=rng.choice([-1, 0, 1, 1, 5, 20, 65, 3000])),
            rng.choice(["shop"] * 8 + ["Shop", "shop ", "", None]),
            rng.choice(event_types),
            rng.choice([None, 0, -1, *[rng.randint(1, 900)] * 6]),
            rng.choice([None, -250, 1999, 2**63 - 1]),
            rng.choice([None, *[rng.randint(0, 5000)] * 5]),
        )
        rows += [row] * (500 if event_id == 1 else rng.choice([1, 1, 1, 2]))
    return rows


def _generate_table_loads(rng: random.Random) -> list[tuple]:
    table_names = ["orders"] * 5 + ["Orders", "rarely"]
    statuses = ["ok"] * 5 + ["failed", "OK", "running"]
    counts = [None, 0, 10, 5000]
    rows = [
        (
            rng.choice(table_names),
            _random_timestamp(rng, 60),
            rng.choice(statuses),
            *rng.choices(counts, k=2),
        )
        for _ in range(150)
    ]
    rows += [
        ("just now", NOW, "ok", 1, 2),
        ("too late", NOW + _ONE_MICROSECOND, "ok", 1, 0),
    ]
    return rows + [("vast", NOW, "ok", 2**63 - 1, 0)] * 2


def _make_ratio_definitions() -> list[tuple]:
    operands = {
        "by heavy": ("plain", "gateway.requests_1h"),
        "of heavy": ("gateway.requests_1h", "shared"),
        "heavy twice": ("gateway.requests_1h", "gateway.requests_1h"),
        "of copies": ("copied", "disputed"),
        "overflows": ("huge", "tiny"),
        "by zero": ("huge", "zero"),
        "second": ("by heavy", "Plain"),
        "third": ("second", "of heavy"),
        "fourth": ("third", "by zero"),
        "sparse": ("plain", "constant"),
        "of a shadowed name": ("sparse", "plain"),
        "null operand": (None, "plain"),
        "unknown operand": ("plain", "no such metric"),
        "hen": ("egg", "plain"),
        "egg": ("hen", "plain"),
        "itself": ("itself", "itself"),
        "of a cycle": ("second", "hen"),
    }
    return [(name, "ratios", *pair) for name, pair in operands.items()]


def _make_batch_configs() -> list[tuple]:
    overrides_by_batch = {
        "ops_hourly": {
            "preprocess_n_lags": 3,
            "alert_status_threshold": 0.8,
            "model_params": {"n_estimators": 60},
        },
        "growth_daily": {
            "ingest_every_minutes": 1440,
            "train_max_n": 1500,
            "train_max_n_days_ago": 90,
            "score_max_n": 5,
        },
        "debug": {
            "debug_alert_always": True,
            "alert_max_n": 1200,
            "model_type": "other",
            "ingest_every_minutes": 0,
        },
        "no/lags=%": {
            "preprocess_n_lags": 0,
            "preprocess_feature_hour_of_day": False,
            "alert_smooth_n": 0,
            "alert_window_last_n": 30,
            "model_params": {"contamination": 0.6},
        },
        "strict": {
            "fail_on_alert": True,
            "alert_smooth_n": 6,
            "alert_status_threshold": 0.0,
            "preprocess_feature_is_weekday": False,
        },
        "": {"alert_status_threshold": 0.25},
        "without points": {"fail_on_alert": True},
        "negative": {"alert_smooth_n": -1},
    }
    return [
        config_row(name, **overrides) for name, overrides in overrides_by_batch.items()
    ]


def _generate_shop_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_amount() -> float | None:
        return rng.choice([None, math.nan] + [rng.randint(0, 4000) / 4] * 60)

    run_time = datetime(2001, 8, 1)
    order_dates = [
        None,
        run_time,
        run_time - _ONE_MICROSECOND,
        run_time - timedelta(days=30),
        run_time - timedelta(days=30) - _ONE_MICROSECOND,
    ]
    user_ids = [1, 1, 1, 2, -3, None]
    event_types = ["view", "View", None]
    return {
        "events": [
            (
                _random_timestamp(rng, 400),
                rng.choice(user_ids),
                rng.choice(event_types),
                random_amount(),
            )
            for _ in range(300)
        ]
        + [(hours_ago(24 * day + 1), 4, "view", None) for day in range(5)],
        "orders": [
            (
                rng.choice([None, 1, 2, 3, 4, 5, 6]),
                random_amount(),
                rng.choice(order_dates),
            )
            for _ in range(120)
        ],
        "customer": [(1, 0), (2, 0), (3, 1), (4, None), (5, 9)],
        "nation": [(0, "NORTH"), (1, "SOUTH"), (2, "EAST")],
    }
