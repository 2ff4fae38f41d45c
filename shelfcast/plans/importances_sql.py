"""DuckDB SQL equivalents of the plans in `shelfcast.plans.importances`."""

_TOTAL_IMPORTANCE = "coalesce(sum(importance) FILTER (isfinite(importance)), 0)"
_MEANS = """
means AS (SELECT exp_id, feature, avg(importance) AS value FROM run_importances WHERE isfinite(importance) GROUP BY ALL)
"""

IMPORTANCE_REPORT = f"""WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY exp_id ORDER BY round(total_importance, 9) DESC, feature)::INT AS position,
           count(*) OVER (PARTITION BY exp_id) AS n
    FROM (SELECT exp_id, feature, {_TOTAL_IMPORTANCE} AS total_importance FROM run_importances GROUP BY ALL)
)
SELECT exp_id, 'top' AS side, position, feature, total_importance FROM placed WHERE position <= 10
UNION ALL SELECT exp_id, 'bottom', position, feature, total_importance FROM placed WHERE position > n - 10"""

IMPORTANCE_SHARES = f"""
SELECT *, CASE WHEN abs(sum(importance) OVER fold) > 1e-12 THEN importance / sum(importance) OVER fold END AS share
FROM (SELECT exp_id, holdout, feature, {_TOTAL_IMPORTANCE} AS importance FROM run_importances GROUP BY ALL)
WINDOW fold AS (PARTITION BY exp_id, holdout)"""

IMPORTANCE_ACROSS_RUNS = f"""WITH {_MEANS}
SELECT feature, count(*) AS n_runs, avg(value) AS mean_importance, min(value) AS min_importance,
       max(value) AS max_importance, count(*) FILTER (value > 1e-12) AS n_runs_helpful
FROM means GROUP BY feature"""

IMPORTANCE_SHIFT = f"""WITH {_MEANS},
paired AS (
    SELECT run.exp_id, feature, parent_id, max(value) FILTER (means.exp_id = run.exp_id) AS importance,
           max(value) FILTER (means.exp_id = parent_id) AS parent_importance
    FROM (SELECT exp_id, parent_id, unnest([exp_id, parent_id]) AS side FROM run_ledger) run
    JOIN means ON means.exp_id = side
    WHERE parent_id <> run.exp_id
      AND run.exp_id IN (SELECT exp_id FROM means) AND parent_id IN (SELECT exp_id FROM means)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN parent_importance IS NULL THEN 'added' WHEN importance IS NULL THEN 'dropped' ELSE 'kept' END
           AS status,
       coalesce(importance, 0) - coalesce(parent_importance, 0) AS delta
FROM paired"""
