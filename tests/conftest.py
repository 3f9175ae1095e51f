from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from spikewatch.operators.skew import PART_ROWS_SETTING
from spikewatch.session import build_session
from spikewatch.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import NOW, override_spark_conf, run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A time zone with a half-hour offset and DST exposes any dependence on local time.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def events_with_burst(
    sample_tables: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory of sample events that end with large oscillations in storefront page views.

    The burst lasts eight hours to cover all four lags of each of the four points that an alert averages.
    """
    data_dir = tmp_path_factory.mktemp("burst")
    burst_sql = f"""
    FROM app_events UNION ALL BY NAME
    SELECT -row_number() OVER () AS event_id, TIMESTAMPTZ '{NOW}' - to_hours(age) AS event_ts, event_ts AS received_ts,
      'storefront' AS app_name, 'pageview' AS event_type
    FROM range(1, 9) AS hours(age), range(if(age % 2 = 1, 300, 1))"""
    pq.write_table(run_sql(sample_tables, burst_sql), data_dir / "app_events.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_parts(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so that a 100-row metric exercises the skew-handling code paths."""
    with override_spark_conf(spark, {PART_ROWS_SETTING: "40"}):
        yield
