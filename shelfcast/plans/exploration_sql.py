"""DuckDB SQL equivalents of the plans in `shelfcast.plans.exploration`."""

from shelfcast.sources.inputs_sql import SALES

MONTHLY_TREND = f"""WITH {SALES}
SELECT '_' || period AS label, period[1:4]::INT AS year, period[5:6]::INT AS month, sum(item_cnt_day) AS units,
       count(*) AS active_series, (SELECT count(DISTINCT (shop_id, item_id)) FROM sales) AS total_series
FROM monthly GROUP BY period"""

INVALID_SALES_COUNTS = f"""WITH {SALES}
SELECT count(reject_reason) AS n_invalid, count(*) FILTER (reject_reason = 'bad_date') AS n_bad_date,
       count(*) FILTER (reject_reason = 'no_key') AS n_no_key
FROM typed"""

SALES_PREVIEW = f"""WITH {SALES}
SELECT sale_day, shop_id, item_id, item_price, item_cnt_day, dayname(sale_day) AS weekday,
       shop_id || '_' || item_id AS mkey
FROM sales ORDER BY sale_day, shop_id, item_id, item_price NULLS FIRST, item_cnt_day NULLS FIRST LIMIT 5"""

_NUMERIC = ("shop_id", "item_id", "item_price", "item_cnt_day", "year", "month")
_CELLS = " UNION ALL ".join(
    f"""SELECT '{x}' AS left_column, '{y}' AS right_column, count(*) AS n_rows,
               CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS corr
        FROM dated WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x in _NUMERIC
    for y in _NUMERIC
)
SALES_CORRELATION = f"""WITH {SALES},
dated AS MATERIALIZED (SELECT *, year(sale_day) AS year, month(sale_day) AS month FROM sales)
SELECT *, left_column = right_column AS same FROM ({_CELLS})"""

SERIES_ACTIVITY_RANK = f"""WITH {SALES}
SELECT shop_id, item_id, shop_id || '_' || item_id AS mkey, count(*) AS n_rows,
       row_number() OVER (ORDER BY count(*) DESC, shop_id, item_id) AS position
FROM sales GROUP BY shop_id, item_id"""

SALES_DRILLDOWN = f"""WITH {SALES},
busiest AS (SELECT shop_id, item_id FROM sales GROUP BY ALL ORDER BY count(*) DESC, shop_id, item_id LIMIT 1),
rarest AS (
    SELECT item_id, item_price FROM sales SEMI JOIN busiest USING (item_id) WHERE item_price IS NOT NULL
    GROUP BY ALL ORDER BY count(*), item_price LIMIT 1
)
SELECT lookup, sale_day, shop_id, item_id, item_price, item_cnt_day FROM (
    SELECT 'item_shop' AS lookup, * FROM sales SEMI JOIN busiest USING (shop_id, item_id)
    UNION ALL SELECT 'item_price', * FROM sales SEMI JOIN rarest USING (item_id, item_price)
)"""

SERIES_LIFESPAN = f"""WITH {SALES}
SELECT shop_id, item_id, min(period) AS first_period, max(period) AS last_period,
       count(DISTINCT period)::INT AS active_months,
       (date_diff('month', min(sale_day), max(sale_day)) + 1 - active_months)::INT AS empty_months
FROM sales GROUP BY shop_id, item_id"""

SERIES_TURNOVER = f"""WITH {SALES},
lives AS (
    SELECT min(period) AS born, max(period) AS ended, list(period) AS sold
    FROM monthly WHERE period BETWEEN '201301' AND '201510' GROUP BY shop_id, item_id
)
SELECT period, count(*) FILTER (born = period) AS n_started, count(*) FILTER (ended = period) AS n_ended,
       count(*) FILTER (list_contains(sold, period)) AS n_active,
       count(*) FILTER (NOT list_contains(sold, period)) AS n_dormant
FROM calendar LEFT JOIN lives ON period BETWEEN born AND ended WHERE period < '201511' GROUP BY period"""

CATEGORY_SEASONALITY = f"""WITH {SALES},
by_month AS (
    SELECT item_category_id, month::INT AS month,
           coalesce(sum(item_cnt_day) FILTER (period[5:6]::INT = month), 0) AS units,
           units / if(month > 10, 2, 3) AS mean_units
    FROM monthly JOIN item_catalog USING (item_id) CROSS JOIN range(1, 13) AS months(month)
    WHERE period BETWEEN '201301' AND '201510' AND item_category_id IS NOT NULL GROUP BY item_category_id, months.month
)
SELECT *,
       CASE WHEN sum(units) OVER category > 0 THEN mean_units / (sum(units) OVER category / 34) END AS seasonal_index,
       row_number() OVER (category ORDER BY mean_units DESC, month) = 1 AS is_peak
FROM by_month WINDOW category AS (PARTITION BY item_category_id)"""

TRAILING_ACTIVE_SERIES = f"""WITH {SALES}
SELECT period, span_months, (
    SELECT count(DISTINCT (shop_id, item_id)) FROM sales
    WHERE date_diff('month', sale_day, make_date(year, month, 1)) BETWEEN 0 AND span_months - 1
) AS active_series
FROM calendar CROSS JOIN (VALUES (1), (3), (12)) AS spans(span_months) WHERE period < '201511'"""
