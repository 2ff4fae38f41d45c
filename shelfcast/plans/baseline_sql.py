"""DuckDB SQL equivalents of the plans in `shelfcast.plans.baseline`."""

from shelfcast.sources.inputs_sql import FEATURES, FOLDS

_LINEAR_FIT = "if(min(x) < max(x), regr_slope(y, x), 0 * avg(y)) AS slope, avg(y) - slope * avg(x) AS intercept"
_POINTS = f"{FEATURES}, points AS (SELECT *, item_cnt_day_lag1 AS x FROM features)"

_ERRORS = f"""{_POINTS}, {FOLDS},
lines AS (
    SELECT fold, holdout_start, count(y) AS train_rows, {_LINEAR_FIT}
    FROM folds LEFT JOIN points ON period >= '201401' AND period < holdout_start GROUP BY fold, holdout_start
),
errors AS (
    SELECT fold, shop_id, item_category_id, exp(intercept + slope * x) - exp(y) AS error
    FROM lines JOIN points ON period = holdout_start
)"""

BASELINE_BACKTEST = f"""WITH {_ERRORS},
scores AS (SELECT fold, count(*) AS n, sqrt(avg(error * error)) AS rmse FROM errors GROUP BY fold)
SELECT fold, holdout_start, train_rows, coalesce(n, 0) AS holdout_rows, slope, intercept, rmse,
       avg(rmse) OVER () AS mean_rmse
FROM lines LEFT JOIN scores USING (fold)"""

BASELINE_ERROR_BY_SEGMENT = f"""WITH {_ERRORS}
SELECT fold, segment, segment_id, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM (
    SELECT *, 'shop' AS segment, shop_id AS segment_id FROM errors
    UNION ALL
    SELECT *, if(item_category_id IS NULL, 'no_category', 'category'), coalesce(item_category_id, 0) FROM errors
) GROUP BY ALL"""

BASELINE_FORECAST = f"""WITH {_POINTS}, line AS (SELECT {_LINEAR_FIT} FROM points WHERE period BETWEEN '201401' AND '201510')
SELECT id, least(greatest(exp(coalesce(intercept + slope * x, 0)) - 1, 0), 20) AS item_cnt_month
FROM points CROSS JOIN line WHERE is_forecast"""

RECORD_BASELINE_RUN = f"""
SELECT exp_id, parent_id, score_type, score, benchmark_score, NULL::INT AS n_folds, false AS is_new FROM run_ledger
UNION ALL
SELECT coalesce(max(exp_id), 0) + 1, max(exp_id), 'Average RMSE',
       (SELECT round(avg(rmse), 4) FROM ({BASELINE_BACKTEST})), 1, 5, true
FROM run_ledger"""
