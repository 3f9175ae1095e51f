"""DuckDB reference queries for the expected output of the scoring plans. Tree traversal uses a recursive CTE."""

from __future__ import annotations

from spikewatch.plans import features_sql


def build_models_by_age_sql(model_age: int) -> str:
    return f"""
    SELECT *, count(*) OVER (PARTITION BY metric_name) AS n_versions FROM metric_models
    QUALIFY row_number() OVER (PARTITION BY metric_name ORDER BY trained_at DESC, model_id DESC) = {model_age}"""


def _build_expected_depth_sql(n_rows: str) -> str:
    return f"if({n_rows} <= 2, {n_rows} - 1, 2 * (ln(greatest({n_rows} - 1, 1)) + 0.5772156649) - 2 * ({n_rows} - 1) / {n_rows})"


def build_scoring_sql(feature_rows_sql: str, model_age: int = 1) -> str:
    """Build SQL that scores feature rows with their metric's model, dropping rows without a compatible one.

    ``model_age`` selects the version: 1 is the latest, 2 is the previous one, and so on.
    """
    return f"""
    WITH RECURSIVE models AS MATERIALIZED ({build_models_by_age_sql(model_age)}),
    tree_nodes AS MATERIALIZED (SELECT model_id, unnest(nodes, recursive := true) FROM models),
    scorable AS MATERIALIZED (
      SELECT f.*, model_id, sample_size, score_min, score_max, row_number() OVER () AS row_id
      FROM ({feature_rows_sql}) AS f JOIN models USING (metric_name)
      WHERE list_has_all(names, feature_names)
    ),
    cells AS MATERIALIZED (SELECT row_id, unnest(names) AS feature, unnest(features) AS x FROM scorable),
    walk AS (
      SELECT row_id, model_id, tree, node, 0 AS steps FROM scorable JOIN tree_nodes USING (model_id) WHERE node = 1
      UNION ALL
      SELECT row_id, model_id, tree, if(x <= cut, 2 * node, 2 * node + 1), steps + 1
      FROM walk JOIN tree_nodes USING (model_id, tree, node) LEFT JOIN cells USING (row_id, feature)
      WHERE leaf_rows IS NULL
    ),
    paths AS (
      SELECT row_id, avg(steps + {_build_expected_depth_sql("leaf_rows")}) AS mean_path_length
      FROM walk JOIN tree_nodes USING (model_id, tree, node)
      WHERE leaf_rows IS NOT NULL
      GROUP BY row_id
    )
    SELECT *,
      if(sample_size = 1, 0.5, pow(2, -mean_path_length / {_build_expected_depth_sql("sample_size")})) AS raw_score,
      if(score_max = score_min, 1, score_max - score_min) AS span,
      least(1, greatest(0, (raw_score - score_min) / span)) AS prob_anomaly,
      1 - prob_anomaly AS prob_normal
    FROM scorable JOIN paths USING (row_id)"""


_SCORE_COLUMNS = "metric_timestamp, metric_name, prob_normal, prob_anomaly"

LATEST_SCORES = f"SELECT {_SCORE_COLUMNS} FROM ({build_scoring_sql(features_sql.HOURLY_SCORING_ROWS)})"

LATEST_SCORES_OF_ALL_BATCHES = f"""
SELECT metric_batch_name, {_SCORE_COLUMNS} FROM ({build_scoring_sql(features_sql.build_feature_rows_sql(features_sql.build_all_batch_settings_sql("score")))})"""

BACKFILLED_SCORES = f"""
SELECT {_SCORE_COLUMNS} FROM ({build_scoring_sql(features_sql.HOURLY_LAST_WEEK_ROWS)})
ANTI JOIN metric_scores USING (metric_name, metric_timestamp)"""

FULL_HISTORY_SCORES = f"""
SELECT metric_timestamp, metric_name, metric_value, prob_normal, prob_anomaly
FROM ({build_scoring_sql(features_sql.HOURLY_FULL_HISTORY_ROWS)})"""

AUDITED_SCORES = f"""
SELECT {features_sql.build_wide_columns_sql()}, model_id, mean_path_length, raw_score, prob_normal, prob_anomaly
FROM ({build_scoring_sql(features_sql.HOURLY_SCORING_ROWS)})"""

COMPACTED_SCORES = """
SELECT metric_timestamp, metric_name, avg(prob_normal) AS prob_normal, avg(prob_anomaly) AS prob_anomaly,
  count(*) AS n_scores
FROM metric_scores GROUP BY ALL"""

CURRENT_MODELS = f"""
SELECT metric_name, model_id, trained_at, sample_size, len(feature_names)::INT AS n_features,
  list_unique([n.tree FOR n IN nodes])::INT AS n_trees, len(nodes)::INT AS n_nodes, n_versions
FROM ({build_models_by_age_sql(1)})"""

UNSCORABLE_METRICS = f"""
SELECT metric_name, if(model_id IS NULL, 'no_model', 'feature_mismatch') AS reason, model_id, count(*) AS n_rows
FROM ({features_sql.HOURLY_SCORING_ROWS}) LEFT JOIN ({build_models_by_age_sql(1)}) USING (metric_name)
WHERE model_id IS NULL OR NOT list_has_all(names, feature_names)
GROUP BY ALL"""

RECOMPUTED_THRESHOLDS = f"""
SELECT metric_name, model_id, count(*) AS n_rows, min(raw_score) AS raw_min, max(raw_score) AS raw_max,
  quantile_cont(raw_score, 0.95) AS threshold
FROM ({build_scoring_sql(features_sql.HOURLY_TRAINING_ROWS)})
GROUP BY ALL"""

VERSION_DRIFT = f"""
SELECT metric_name, new.model_id, old.model_id AS previous_model_id, count(*) AS n_rows,
  avg(new.prob_anomaly) AS mean_current, avg(old.prob_anomaly) AS mean_previous,
  avg(abs(new.prob_anomaly - old.prob_anomaly)) AS mean_abs_change,
  max(abs(new.prob_anomaly - old.prob_anomaly)) AS max_abs_change
FROM ({build_scoring_sql(features_sql.HOURLY_LAST_WEEK_ROWS)}) AS new
JOIN ({build_scoring_sql(features_sql.HOURLY_LAST_WEEK_ROWS, model_age=2)}) AS old USING (metric_name, place)
GROUP BY ALL"""

# Exact values used to validate the approximate quantiles.
SORTED_SCORES = "SELECT metric_name, list_sort(list(prob_anomaly)) AS scores FROM metric_scores GROUP BY ALL"
