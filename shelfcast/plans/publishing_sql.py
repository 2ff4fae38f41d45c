"""DuckDB SQL equivalents of the queries in `shelfcast.plans.publishing`."""

from shelfcast.sources.inputs_sql import SALES

PUBLISH_MONTHLY_FORECASTS = f"""WITH {SALES},
versions AS (SELECT number::INT AS version, (201505 + number)::VARCHAR AS due FROM range(1, 7) AS numbers(number)),
known AS (
    SELECT version, shop_id, item_id, period, sum(item_cnt_day) AS units
    FROM versions JOIN sales ON load_date <= strptime(due, '%Y%m')::DATE AND period < due GROUP BY ALL
),
rows AS (
    SELECT version, due, id, period, ln(1 + least(greatest(coalesce(units, 0), 0), 20)) AS y
    FROM versions CROSS JOIN forecast_keys CROSS JOIN calendar
    LEFT JOIN (SELECT version, shop_id, item_id, min(period) AS first_period FROM known GROUP BY ALL)
        USING (version, shop_id, item_id)
    LEFT JOIN known USING (version, shop_id, item_id, period)
    WHERE period BETWEEN coalesce(first_period, due) AND due
),
points AS (SELECT *, lag(y, 1, 0) OVER (PARTITION BY version, id ORDER BY period) AS x FROM rows),
lines AS (
    SELECT version, if(min(x) < max(x), regr_slope(y, x), 0) AS slope, avg(y) - slope * avg(x) AS intercept
    FROM points WHERE period >= '201401' AND period < due GROUP BY version
)
SELECT version, id, period, least(greatest(exp(coalesce(intercept + slope * x, 0)) - 1, 0), 20) AS item_cnt_month,
       version = 6 AS is_current, if(version < 6, least(greatest(coalesce(item_cnt_day, 0), 0), 20), NULL) AS actual
FROM points LEFT JOIN lines USING (version) JOIN forecast_keys USING (id)
LEFT JOIN monthly USING (shop_id, item_id, period)
WHERE period = due"""
