"""DuckDB SQL equivalents of the jobs in `shelfcast.plans.sales`."""

from shelfcast.sources.inputs_sql import PANEL, SALES

CLEAN_SALES = f"""WITH {SALES}
SELECT sale_date, sale_day, period, dayname(sale_day) AS weekday, shop_id, item_id, shop_id || '_' || item_id AS mkey,
       item_price, item_cnt_day, reject_reason
FROM typed"""

MONTHLY_ROLLUP = f"WITH {SALES} SELECT * FROM monthly"

PANEL_RECONCILIATION = f"""WITH {SALES},
outcomes AS (
    SELECT *, CASE WHEN reject_reason IS NOT NULL THEN reject_reason
                   WHEN period NOT BETWEEN '201301' AND '201510' THEN 'outside_history'
                   WHEN listed THEN 'in_panel' ELSE 'not_forecast' END AS outcome
    FROM typed LEFT JOIN (SELECT DISTINCT shop_id, item_id, true AS listed FROM forecast_keys) USING (shop_id, item_id)
)
SELECT outcome, sum(n)::BIGINT AS n_rows, sum(sold) AS units,
       sum(least(greatest(sold, 0), 20)) FILTER (outcome = 'in_panel') AS clipped_units
FROM (
    SELECT outcome, shop_id, item_id, period, count(*) AS n, coalesce(sum(item_cnt_day), 0) AS sold
    FROM outcomes GROUP BY ALL
) GROUP BY outcome"""

FORECAST_KEY_COVERAGE = f"""WITH {SALES},
past AS (FROM sales WHERE period < '201511'),
keys AS (
    SELECT *, EXISTS (FROM past WHERE past.item_id = k.item_id AND past.shop_id = k.shop_id) AS here,
           EXISTS (FROM past WHERE past.item_id = k.item_id) AS anywhere
    FROM forecast_keys k LEFT JOIN item_catalog USING (item_id)
)
SELECT shop_id, count(*) AS n_keys, count(*) FILTER (here) AS n_sold_here,
       count(*) FILTER (anywhere AND NOT here) AS n_sold_elsewhere, count(*) FILTER (NOT anywhere) AS n_never_sold,
       count(*) FILTER (item_category_id IS NULL) AS n_without_category
FROM keys GROUP BY shop_id"""

_AUDITED_COLUMNS = {
    "daily_sales": "sale_date shop_id item_id item_price item_cnt_day load_date",
    "item_catalog": "item_id item_name item_category_id",
    "shops": "shop_id shop_name",
    "item_categories": "item_category_id item_category_name",
    "forecast_keys": "id shop_id item_id",
    "monthly_panel": "id period shop_id item_id item_category_id year month item_cnt_day item_price is_forecast",
}
_AUDIT_QUERY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               {len(columns.split())} AS n_columns,
               count(*) FILTER ({column} IS NULL OR (typeof({column}) = 'DOUBLE'
                   AND {column}::VARCHAR IN ('nan', '-nan', 'inf', '-inf'))) AS n_missing
        FROM {table}"""
    for table, columns in _AUDITED_COLUMNS.items()
    for column in columns.split()
)
MISSING_VALUE_AUDIT = f"""WITH {PANEL}, monthly_panel AS MATERIALIZED (FROM panel)
SELECT *, n_missing > 0 AS has_missing FROM ({_AUDIT_QUERY})"""
