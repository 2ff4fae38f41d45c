"""DuckDB SQL equivalents of the jobs in `shelfcast.plans.splits`."""

from shelfcast.sources.inputs_sql import FEATURES, FOLDS, PANEL

TIME_SPLIT = f"""WITH {FEATURES}
SELECT id, period,
       CASE WHEN period = '201506' THEN 'holdout' WHEN period BETWEEN '201401' AND '201505' THEN 'train'
            ELSE 'unused' END AS role,
       CASE WHEN is_forecast THEN 'forecast' WHEN period >= '201401' THEN 'train' ELSE 'unused' END AS final_role,
       y, item_cnt_day_lag12
FROM features"""

WALK_FORWARD_FOLDS = f"""WITH {PANEL}, {FOLDS}
SELECT fold, id, period, holdout_start, if(period = holdout_start, 'holdout', 'train') AS role, y
FROM panel JOIN folds ON period BETWEEN '201401' AND holdout_start"""

CATEGORY_LEVELS = f"""WITH {PANEL}
SELECT column_name, level, row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS level_index,
       count(*) AS n_rows
FROM panel UNPIVOT (level FOR column_name IN (shop_id, item_id, year, month, item_category_id))
GROUP BY column_name, level"""

ONE_HOT_HOLDOUT = f"""WITH {FEATURES},
cells AS (
    SELECT id, period, unnest(range(6)) AS place, unnest(['', '', '', '', shop_category, '']) AS text,
           unnest([shop_id, item_category_id, year, month, 0, months_since_sale]) AS number
    FROM features
),
slots AS (
    SELECT place, number, text, row_number() OVER (ORDER BY place, number, text) - 1 AS slot
    FROM cells WHERE period BETWEEN '201401' AND '201505' AND number IS NOT NULL GROUP BY place, number, text
)
SELECT id, (SELECT count(*)::INT FROM slots) AS width, coalesce(string_agg(slot, ',' ORDER BY slot), '') AS hot_slots,
       (6 - count(slot))::INT AS n_unseen
FROM cells LEFT JOIN slots USING (place, number, text) WHERE period = '201506' GROUP BY id"""
