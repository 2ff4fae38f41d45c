"""DuckDB SQL equivalents of the jobs in `shelfcast.plans.search` that do not require a model."""

from shelfcast.plans import ledger_sql

SEARCH_CANDIDATES = f"""
SELECT train_start, lags, rolling_windows, count(*) AS n_runs, min(exp_id) AS first_exp_id
FROM ({ledger_sql.RUN_SETTINGS})
WHERE train_start < '201506' AND lags IS NOT NULL AND rolling_windows IS NOT NULL
  AND coalesce(list_min(regexp_extract_all(lags || ',' || rolling_windows, '-?[0-9]+')::DOUBLE[]), 1) >= 1
GROUP BY ALL"""
