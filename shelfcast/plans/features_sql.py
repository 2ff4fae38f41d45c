"""DuckDB SQL equivalents of the plans in `shelfcast.plans.features`."""

from shelfcast.sources.inputs_sql import FEATURES, NAMES, TERMS

_LAGS = ", ".join(f"item_cnt_day_lag{k}" for k in range(1, 13))

FEATURE_TABLE = f"""WITH {FEATURES}, {NAMES}, {TERMS},
listed AS (
    SELECT corpus, doc_id, coalesce(string_agg(term || '=' || term_count, ';' ORDER BY term), '') AS terms
    FROM texts LEFT JOIN bag USING (corpus, doc_id) GROUP BY ALL
)
SELECT id, period, shop_id, item_id, item_category_id, year, month, y, {_LAGS}, shop_category, months_since_sale,
       shop.terms AS shop_terms, category.terms AS category_terms
FROM features
LEFT JOIN listed shop ON shop.corpus = 'shop' AND shop.doc_id = shop_id
LEFT JOIN listed category ON category.corpus = 'category' AND category.doc_id = item_category_id"""

SPARSE_LAG_FEATURES = f"""WITH {FEATURES}
SELECT id, period, y, item_cnt_day_lag1, item_cnt_day_lag2, item_cnt_day_lag3, item_cnt_day_lag6 FROM features"""

ROLLING_MEAN_FEATURES = f"""WITH {FEATURES}
SELECT id, period, rolling_mean_3, rolling_mean_6, rolling_mean_12 FROM features"""

MONTHS_SINCE_SALE = f"WITH {FEATURES} SELECT id, period, last_sale_period, months_since_sale FROM features"

FORECAST_MONTH_FEATURES = f"""WITH {FEATURES}
SELECT id, shop_id, item_id, item_cnt_day_lag1, item_cnt_day_lag2, item_cnt_day_lag3, rolling_mean_3, months_since_sale
FROM features WHERE is_forecast"""

SERIES_TFIDF_FEATURES = f"""WITH {NAMES}, {TERMS},
owners AS (
    SELECT id, 'shop' AS corpus, shop_id AS doc_id FROM forecast_keys
    UNION ALL SELECT id, 'category', item_category_id FROM forecast_keys JOIN item_catalog USING (item_id)
)
SELECT id, prefix || term AS feature, weight
FROM owners JOIN weights USING (corpus, doc_id) JOIN prefixes USING (corpus)"""

LAG_CORRELATION = f"""WITH {FEATURES},
points AS (
    SELECT y, unnest([{_LAGS}]) AS x, unnest(range(1, 13)) AS k FROM features WHERE period BETWEEN '201401' AND '201510'
)
SELECT k::INT AS lag_months, count(y) AS n_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS corr
FROM range(1, 13) AS lags(k) LEFT JOIN points USING (k) GROUP BY k"""

RECENCY_LEAK_AUDIT = f"""WITH {FEATURES}
SELECT if(is_forecast, 'forecast', 'train') AS role, months_since_sale, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY is_forecast) AS row_share,
       avg((y > 0)::INT) FILTER (NOT is_forecast) AS selling_share, avg(y) FILTER (NOT is_forecast) AS mean_y
FROM features WHERE period >= '201401' GROUP BY is_forecast, months_since_sale"""

YEAR_ON_YEAR_DEMAND = f"""WITH {FEATURES},
clipped AS (SELECT *, least(greatest(item_cnt_day, 0), 20) AS sold FROM panel)
SELECT id, shop_id, item_id, max(sold) FILTER (period = '201510') AS units,
       max(sold) FILTER (period = '201410') AS units_year_before, max(sold) FILTER (period > '201410') AS peak_units
FROM clipped WHERE NOT is_forecast GROUP BY ALL"""
