"""Fixed run time and batch settings used by the predefined queries."""

from datetime import UTC, datetime

from spikewatch.settings import BatchSettings, daily_batch, hourly_batch

RUN_TIME = datetime(2024, 1, 31, tzinfo=UTC)
SEED = 2024

DEFAULTS = BatchSettings("defaults")
OPS_HOURLY = hourly_batch("ops_hourly", score_fail_on_no_model=False)
GROWTH_DAILY = daily_batch("growth_daily")
