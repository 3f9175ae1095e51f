"""DuckDB reference queries for the detection plans that do not involve randomized forest training."""

from spikewatch.plans.alerts_sql import HOURLY_RULE, build_alert_rows_sql
from spikewatch.plans.scoring_sql import LATEST_SCORES

ALERTS_AFTER_SCORING = build_alert_rows_sql(
    HOURLY_RULE, f"(SELECT * FROM metric_scores UNION ALL BY NAME ({LATEST_SCORES}))"
)
