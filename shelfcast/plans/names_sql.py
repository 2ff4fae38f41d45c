"""DuckDB SQL equivalents of the queries in `shelfcast.plans.names`."""

from shelfcast.sources.inputs_sql import NAMES, TERMS

TRANSLATE_NAMES = f"WITH {NAMES} SELECT * FROM names"

TRANSLATE_ITEM_NAMES = f"""WITH {NAMES}
SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS row_index, item_name,
       coalesce(target_text, item_name) AS item_name_en, target_text IS NOT NULL AS translated
FROM item_catalog LEFT JOIN dictionary ON source_text = item_name"""

NAME_BAG_OF_WORDS = f"""WITH {NAMES}, {TERMS}
SELECT corpus AS dimension, doc_id AS dim_id, term, prefix || term AS feature, coalesce(term_count, 0) AS term_count
FROM texts JOIN prefixes USING (corpus) JOIN (SELECT DISTINCT corpus, term FROM bag) USING (corpus)
LEFT JOIN bag USING (corpus, doc_id, term)"""

CATEGORY_TEXT_REPORT = f"""WITH {NAMES}, {TERMS},
sparse AS (
    FROM (
        SELECT 'words' AS variant, corpus, doc_id, term, term_count::DOUBLE AS value FROM counts WHERE n_words = 1
        UNION ALL SELECT 'rare_words', corpus, doc_id, term, term_count FROM counts WHERE n_words = 1 AND doc_count = 3
        UNION ALL SELECT 'distinct_terms', corpus, doc_id, term, term_count FROM bag
        UNION ALL SELECT 'tfidf', corpus, doc_id, term, weight FROM weights
    ) WHERE corpus = 'category'
),
dense AS (
    SELECT variant, doc_id, term, coalesce(value, 0) AS value
    FROM texts JOIN (SELECT DISTINCT variant, corpus, term FROM sparse) USING (corpus)
    LEFT JOIN sparse USING (variant, doc_id, term)
),
cells AS (
    SELECT variant, a.term AS left_term, b.term AS right_term,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS corr
    FROM dense a JOIN dense b USING (variant, doc_id) GROUP BY ALL
)
SELECT *, left_term = right_term AS same, NOT same AND coalesce(round(corr, 9) > 0.7, false) AS strong FROM cells"""
