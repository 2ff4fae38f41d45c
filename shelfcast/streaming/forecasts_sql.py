"""DuckDB reference queries for the `shelfcast.streaming.forecasts` tables after all sales have been processed."""

from shelfcast.sources.inputs_sql import FEATURES, PANEL

STREAM_FORECAST_FEATURES = f"""WITH {FEATURES}
SELECT id, item_cnt_day_lag1, item_cnt_day_lag2, item_cnt_day_lag3, item_cnt_day_lag12, months_since_sale
FROM features WHERE is_forecast"""

STREAM_FORECAST_ERROR = f"""WITH {PANEL},
by_key AS (
    SELECT id, shop_id,
           sum(units) FILTER (period = '201509') AS forecast, sum(units) FILTER (period = '201510') AS actual
    FROM (SELECT *, least(greatest(item_cnt_day, 0), 20) AS units FROM grid) GROUP BY ALL
)
SELECT shop_id, count(*) AS n_keys, sum(forecast) AS forecast_units, sum(actual) AS actual_units,
       sqrt(avg((forecast - actual) ^ 2)) AS rmse
FROM by_key GROUP BY shop_id"""
