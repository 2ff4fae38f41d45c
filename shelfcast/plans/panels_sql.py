"""DuckDB SQL equivalents of the queries in `shelfcast.plans.panels`."""

from shelfcast.sources.inputs_sql import PANEL, SALES

MONTHLY_PANEL = f"""WITH {PANEL}
SELECT id, period, shop_id, item_id, item_category_id, year, month, item_cnt_day, item_price, is_forecast FROM panel"""

FULL_GRID_PANEL = f"""WITH {PANEL}
SELECT id, period, shop_id, item_id, item_category_id, item_cnt_day, item_price, before_first_sale FROM grid"""

SCALED_PANEL = f"""WITH {PANEL}
SELECT id, period, y, CASE WHEN item_price IS NOT NULL THEN ln(1 + least(greatest(item_price, 0), 20)) END AS log_price
FROM panel"""

SHOP_CATEGORY_PANEL = f"""WITH {SALES},
universe AS (
    SELECT DISTINCT shop_id, item_category_id FROM forecast_keys JOIN item_catalog USING (item_id)
    WHERE item_category_id IS NOT NULL
),
totals AS (
    SELECT shop_id, item_category_id, period, sum(item_cnt_day) AS sold
    FROM monthly JOIN item_catalog USING (item_id) WHERE period < '201511' GROUP BY ALL
),
starts AS (SELECT shop_id, item_category_id, min(period) AS first_period FROM totals GROUP BY ALL),
filled AS (
    SELECT shop_id, item_category_id, period, coalesce(sold, 0) AS units
    FROM universe CROSS JOIN calendar
    LEFT JOIN starts USING (shop_id, item_category_id) LEFT JOIN totals USING (shop_id, item_category_id, period)
    WHERE period >= coalesce(first_period, '201511')
)
SELECT *, lag(units, 1, 0) OVER series AS units_lag1, lag(units, 12, 0) OVER series AS units_lag12
FROM filled WINDOW series AS (PARTITION BY shop_id, item_category_id ORDER BY period)"""

IMPUTE_PRICE = f"""WITH {PANEL},
known AS (FROM panel WHERE period < '201506'),
choices AS (
    SELECT id, period, item_price, by_category, (SELECT median(item_price) FROM known) AS overall,
           last_value(item_price IGNORE NULLS) OVER (PARTITION BY id ORDER BY period) AS carried
    FROM panel LEFT JOIN (SELECT item_category_id, median(item_price) AS by_category FROM known GROUP BY ALL)
    USING (item_category_id)
),
filled AS (
    SELECT id, period, coalesce(carried, by_category, overall) AS price,
           CASE WHEN item_price IS NOT NULL THEN 'observed' WHEN carried IS NOT NULL THEN 'carried'
                WHEN by_category IS NOT NULL THEN 'category' WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END
               AS price_source
    FROM choices
)
SELECT *, lag(price) OVER (PARTITION BY id ORDER BY period) AS price_lag1 FROM filled"""

PANEL_MONTH_REFRESH = f"""WITH {PANEL},
old AS (SELECT shop_id, item_id, min(period) AS old_start FROM sales WHERE load_date <= DATE '2015-10-01' GROUP BY ALL),
late AS (SELECT DISTINCT shop_id, item_id, period, true AS touched FROM sales WHERE load_date > DATE '2015-10-01')
SELECT id, period, item_cnt_day, item_price, is_forecast,
       CASE WHEN period NOT BETWEEN least(old_start, '201510') AND '201510' THEN 'inserted'
            WHEN period = '201510' OR touched THEN 'revised' ELSE 'kept' END AS status
FROM panel LEFT JOIN old USING (shop_id, item_id) LEFT JOIN late USING (shop_id, item_id, period)"""
