"""DuckDB SQL equivalents of the queries in `shelfcast.plans.ledger`."""

from shelfcast.sources.inputs_sql import PANEL

_RUNS = """
runs AS (
    SELECT * REPLACE (if(isfinite(score), score, NULL) AS score,
                      if(isfinite(benchmark_score), benchmark_score, NULL) AS benchmark_score),
           if(params LIKE '{%}', replace(params, '''', '"'), NULL) AS text
    FROM run_ledger
)"""


def _extract_setting_sql(key: str, pattern: str) -> str:
    after_key = f"""regexp_extract(text, '(?s)"{key}": *(.*)', 1)"""
    return rf"""nullif(trim(regexp_extract({after_key}, '^({pattern}|"(?:{pattern})")\s*[,}}]', 1), '"'), '')"""


def _normalize_list_sql(column: str) -> str:
    numbers = f"regexp_extract_all({column}, '-?[0-9]+')"
    expanded_range = f"range({numbers}[1]::BIGINT, {numbers}[2]::BIGINT)::VARCHAR[]"
    comma_separated = f"array_to_string(CASE WHEN {column} LIKE 'list%' THEN {expanded_range} ELSE {numbers} END, ',')"
    return f"CASE WHEN {column} IS NOT NULL THEN coalesce({comma_separated}, '') END AS {column}"


_MONTH = "[0-9]{4}(?:0[1-9]|1[0-2])"
_COUNT = "[0-9]{1,4}"
_LIST_PATTERN = (
    r"\[ *(?:-?[0-9]+ *(?:, *-?[0-9]+ *)*)?\]|list\(range\(-?[0-9]+, *-?[0-9]+\)\)"
)

_SETTINGS = f"""{_RUNS},
written AS (
    SELECT exp_id, text IS NOT NULL AS readable,
           {_extract_setting_sql("trainstart", _MONTH)} AS train_start, {_extract_setting_sql("holdstart", _MONTH)} AS hold_start,
           {_extract_setting_sql("folds", _COUNT)}::INT AS folds, {_extract_setting_sql("holdoutmonths", _COUNT)}::INT AS holdout_months,
           {_extract_setting_sql("holdoutshift", _COUNT)}::INT AS holdout_shift,
           if(contains(text, '"laglist":'), {_extract_setting_sql("laglist", _LIST_PATTERN)}, {_extract_setting_sql("Lags", _LIST_PATTERN)}) AS lags,
           {_extract_setting_sql("rollingwindows", _LIST_PATTERN)} AS rolling_windows
    FROM runs
),
settings AS (SELECT * REPLACE ({_normalize_list_sql("lags")}, {_normalize_list_sql("rolling_windows")}) FROM written)"""

_FOLD_SCORES = _RUNS + r""",
entries AS (
    SELECT exp_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(regexp_extract(text, '"Holdout Scores"[^{]*\{([^}]*)\}', 1), '(') AS parts FROM runs)
),
parsed AS (
    SELECT exp_id, place, regexp_extract(
        part, '^([0-9]+), "([0-9]{6})"\): ([+-]?[0-9]+\.?[0-9]*(?:e[+-]?[0-9]+)?) *(?:,|$)', ['fold', 'month', 'rmse']
    ) AS entry FROM entries
),
fold_scores AS (
    SELECT exp_id, entry.fold::INT AS fold, entry.month AS holdout_start, entry.rmse::DOUBLE AS rmse
    FROM parsed WHERE entry.fold <> '' QUALIFY row_number() OVER (PARTITION BY exp_id, fold ORDER BY place) = 1
)"""

RUN_DELTAS = f"""WITH {_RUNS}
SELECT run.exp_id, run.parent_id, run.score, parent.score AS parent_score,
       round(run.score - parent.score, 4) AS improvement_parent,
       round(run.score - run.benchmark_score, 4) AS improvement_benchmark,
       (epoch_us(run.end_time) - epoch_us(run.start_time)) // 1000000 AS duration_seconds
FROM runs run LEFT JOIN runs parent ON parent.exp_id = run.parent_id"""

RUN_LINEAGE = f"""WITH RECURSIVE {_RUNS},
ancestors(origin, origin_score, exp_id, parent_id, score, steps) AS (
    SELECT exp_id, score, exp_id, parent_id, score, 0 FROM runs
    UNION ALL
    SELECT origin, origin_score, runs.exp_id, runs.parent_id, runs.score, steps + 1
    FROM ancestors JOIN runs ON runs.exp_id = ancestors.parent_id AND runs.exp_id < ancestors.exp_id
)
SELECT origin AS exp_id, min(ancestors.exp_id) AS root_id, max(steps) AS depth,
       min(score) FILTER (steps > 0) AS best_ancestor_score,
       round(origin_score - first(score ORDER BY steps DESC), 4) AS change_from_root
FROM ancestors GROUP BY origin, origin_score"""

RUN_SETTINGS = f"WITH {_SETTINGS} SELECT * FROM settings"

BEST_RUN_PER_SETTING = f"""WITH {_SETTINGS}
SELECT project_name, train_start, lags, count(*) AS n_runs, avg(score) AS mean_score, min(score) AS best_score,
       first(exp_id ORDER BY score, exp_id) AS best_exp_id
FROM runs JOIN settings USING (exp_id)
WHERE score_type = 'Average RMSE' AND score IS NOT NULL AND train_start IS NOT NULL AND lags IS NOT NULL GROUP BY ALL"""

RUN_FOLD_SCORES = f"""WITH {_FOLD_SCORES},
parents AS (SELECT exp_id AS parent_id, holdout_start, arg_min(rmse, fold) AS parent_rmse FROM fold_scores GROUP BY ALL)
SELECT exp_id, fold, holdout_start, rmse, parent_rmse, rmse - parent_rmse AS delta
FROM fold_scores JOIN runs USING (exp_id) LEFT JOIN parents USING (parent_id, holdout_start)"""

RUN_SCORE_AUDIT = f"""WITH {_FOLD_SCORES}
SELECT exp_id, count(*)::INT AS n_folds, avg(rmse) AS mean_rmse, score, score - mean_rmse AS gap
FROM fold_scores JOIN runs USING (exp_id) GROUP BY exp_id, score HAVING score IS NULL OR abs(gap) > 0.0001"""

RUN_FOLD_PLAN = f"""WITH {PANEL}, {_SETTINGS},
sizes AS (SELECT strptime(period, '%Y%m') AS day, count(*) AS n FROM panel WHERE NOT is_forecast GROUP BY period),
windows AS (
    SELECT exp_id, fold::INT AS fold, strptime(train_start, '%Y%m') AS trains,
           strptime(hold_start, '%Y%m') + to_months((fold::INT - 1) * holdout_shift) AS starts,
           starts + to_months(holdout_months) AS ends
    FROM (SELECT *, unnest(range(1, folds + 1)) AS fold FROM settings)
    WHERE train_start IS NOT NULL AND hold_start IS NOT NULL AND holdout_months >= 1 AND holdout_shift >= 1
)
SELECT exp_id, fold, strftime(starts, '%Y%m') AS holdout_start, strftime(ends, '%Y%m') AS holdout_end,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM sizes WHERE day >= trains AND day < starts) AS train_rows,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM sizes WHERE day >= starts AND day < ends) AS holdout_rows,
       ends > DATE '2015-11-01' AS rejected
FROM windows"""

LEDGER_CSV_ROUND_TRIP = f"""WITH {_RUNS}
SELECT exp_id, nullif(project_name, '') AS project_name, parent_id, nullif(description, '') AS description,
       date_trunc('second', start_time) AS start_time, date_trunc('second', end_time) AS end_time,
       nullif(score_type, '') AS score_type, score, benchmark_score, nullif(params, '') AS params
FROM runs"""
