"""Common table expressions for the DuckDB reference queries that the jobs are tested against.

The queries favour readability over scalability and assume the default settings.
"""

SALES = r"""
typed AS (
    SELECT sale_date, shop_id, item_id, load_date,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND sale_date NOT LIKE '%0000'
                THEN try_strptime(sale_date, '%d.%m.%Y')::DATE END AS sale_day,
           lpad(strftime(sale_day, '%Y%m'), 6, '0') AS period,
           CASE WHEN isfinite(item_price) THEN item_price END AS item_price,
           CASE WHEN isfinite(item_cnt_day) THEN item_cnt_day END AS item_cnt_day,
           CASE WHEN sale_day IS NULL THEN 'bad_date' WHEN shop_id IS NULL OR item_id IS NULL THEN 'no_key' END
               AS reject_reason
    FROM daily_sales
),
sales AS (SELECT * FROM typed WHERE reject_reason IS NULL),
monthly AS (
    SELECT shop_id, item_id, period,
           coalesce(sum(item_cnt_day), 0) AS item_cnt_day, avg(item_price) AS item_price, count(*) AS n_rows
    FROM sales GROUP BY ALL
),
calendar AS (
    SELECT strftime(day, '%Y%m') AS period, year(day)::INT AS year, month(day)::INT AS month
    FROM generate_series(DATE '2013-01-01', DATE '2015-11-01', INTERVAL 1 MONTH) AS months(day)
)"""

PANEL = f"""{SALES},
grid AS (
    SELECT id, period, shop_id, item_id, item_category_id, year, month, period = '201511' AS is_forecast,
           coalesce(item_cnt_day, 0) AS item_cnt_day, item_price,
           period < least(first_period, '201511') AS before_first_sale
    FROM forecast_keys CROSS JOIN calendar
    LEFT JOIN item_catalog USING (item_id)
    LEFT JOIN (SELECT shop_id, item_id, min(period) AS first_period FROM monthly GROUP BY ALL) USING (shop_id, item_id)
    LEFT JOIN (FROM monthly WHERE period < '201511') USING (shop_id, item_id, period)
),
panel AS (SELECT *, ln(1 + least(greatest(item_cnt_day, 0), 20)) AS y FROM grid WHERE NOT before_first_sale)"""

_LAGS = ", ".join(
    f"lag(y, {k}, 0) OVER series AS item_cnt_day_lag{k}" for k in range(1, 13)
)
_ROLLING_MEANS = ", ".join(
    f"if(row_number() OVER series > {n}, avg(y) OVER (series ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING), 0)"
    f" AS rolling_mean_{n}"
    for n in (3, 6, 12)
)

FEATURES = f"""{PANEL},
windowed AS (
    SELECT *, {_LAGS}, {_ROLLING_MEANS},
           max(period) FILTER (y > 0) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_sale_period
    FROM panel WINDOW series AS (PARTITION BY id ORDER BY period)
),
features AS (
    SELECT *, shop_id || '_' || coalesce(item_category_id::VARCHAR, 'nan') AS shop_category,
           coalesce(date_diff('month', strptime(last_sale_period, '%Y%m'), strptime(period, '%Y%m')), 0)::INT
               AS months_since_sale
    FROM windowed
)"""

FOLDS = """
folds AS (SELECT fold::INT AS fold, (201505 + fold)::VARCHAR AS holdout_start FROM range(1, 6) AS numbers(fold))"""

NAMES = """
dictionary AS (
    SELECT source_text, min(target_text) AS target_text FROM name_translations WHERE target_text <> '' GROUP BY ALL
),
names AS (
    SELECT dimension, dim_id, name, coalesce(target_text, name) AS name_en, target_text IS NOT NULL AS translated
    FROM (
        SELECT 'shop' AS dimension, shop_id AS dim_id, shop_name AS name FROM shops
        UNION ALL SELECT 'category', item_category_id, item_category_name FROM item_categories
    ) LEFT JOIN dictionary ON source_text = name
),
prefixes(corpus, prefix) AS (VALUES ('shop', 'shop_name_en_'), ('category', 'item_category_name_en_')),
texts AS (SELECT dimension AS corpus, dim_id AS doc_id, name_en AS text FROM names)"""

# Requires a preceding `texts` CTE with the columns `corpus`, `doc_id` and `text`.
TERMS = r"""
sizes AS (SELECT corpus, count(*) AS n_texts FROM texts GROUP BY ALL),
words AS (
    SELECT corpus, doc_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS tokens FROM texts)
),
occurrences AS (
    SELECT corpus, doc_id, word AS term, 1 AS n_words FROM words
    UNION ALL
    SELECT corpus, doc_id, word || ' ' || lead(word) OVER (PARTITION BY corpus, doc_id ORDER BY place), 2 FROM words
),
counts AS (
    SELECT *, count(*) OVER (PARTITION BY corpus, term) AS doc_count
    FROM (SELECT *, count(*)::INT AS term_count FROM occurrences WHERE term IS NOT NULL GROUP BY ALL)
    QUALIFY doc_count >= 3
),
vocabulary AS (
    SELECT *, first(term) OVER (PARTITION BY corpus, postings ORDER BY n_words DESC, term) AS kept_term,
           count(*) OVER (PARTITION BY corpus, postings)::INT AS group_size
    FROM (
        SELECT corpus, term, n_words, doc_count, sum(term_count)::BIGINT AS total_count,
               string_agg(doc_id || ':' || term_count, ',' ORDER BY doc_id) AS postings
        FROM counts GROUP BY ALL
    )
),
bag AS (SELECT counts.* FROM counts JOIN vocabulary USING (corpus, term) WHERE term = kept_term),
weights AS (
    SELECT corpus, doc_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY corpus, doc_id)) AS weight
    FROM (SELECT *, term_count * (ln((1 + n_texts) / (1 + doc_count)) + 1) AS raw FROM counts JOIN sizes USING (corpus))
)"""
