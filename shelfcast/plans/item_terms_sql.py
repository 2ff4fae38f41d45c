"""DuckDB SQL equivalents of the queries in `shelfcast.plans.item_terms`."""

from shelfcast.sources.inputs_sql import TERMS

_ITEM_TERMS = f"texts AS (SELECT 'item' AS corpus, item_id AS doc_id, item_name AS text FROM item_catalog), {TERMS}"

# Requires a preceding `sparse` CTE with columns `doc_id`, `term` and `value`.
_PAIRS = """
moments AS (
    SELECT term, n_texts, sum(value) AS total,
           CASE WHEN count(*) < n_texts OR min(value) < max(value)
                THEN sqrt(sum(value * value) - total * total / n_texts) END AS spread
    FROM sparse CROSS JOIN sizes GROUP BY term, n_texts
),
pairs AS (
    SELECT left_term, right_term, shared_items,
           (products - a.total * b.total / a.n_texts) / (a.spread * b.spread) AS corr
    FROM (
        SELECT a.term AS left_term, b.term AS right_term, count(*) AS shared_items, sum(a.value * b.value) AS products
        FROM sparse a JOIN sparse b ON a.doc_id = b.doc_id AND a.term <> b.term GROUP BY ALL
    ) JOIN moments a ON a.term = left_term JOIN moments b ON b.term = right_term
)"""

_STRONG_PAIRS = f"""{_ITEM_TERMS}, sparse AS (SELECT doc_id, term, weight AS value FROM weights), {_PAIRS},
strong AS MATERIALIZED (SELECT left_term, right_term, corr FROM pairs WHERE round(corr, 9) > 0.7)"""

ITEM_TERM_VOCABULARY = f"""WITH {_ITEM_TERMS}
SELECT term, n_words, doc_count, total_count, row_number() OVER (ORDER BY term) - 1 AS term_index FROM vocabulary"""

ITEM_DUPLICATE_TERMS = f"""WITH {_ITEM_TERMS}
SELECT term, kept_term, group_size, doc_count FROM vocabulary WHERE term <> kept_term"""

ITEM_BAG_OF_WORDS = (
    f"WITH {_ITEM_TERMS} SELECT doc_id AS item_id, term, term_count FROM bag"
)

DOCUMENT_BAG_OF_WORDS = f"""WITH texts AS (SELECT 'document' AS corpus, doc_id, text FROM documents), {TERMS}
SELECT doc_id, term, term_count FROM bag"""

ITEM_TFIDF = f"WITH {_ITEM_TERMS} SELECT doc_id AS item_id, term, weight FROM weights"

ITEM_TERM_CORRELATION = f"""WITH {_ITEM_TERMS},
sparse AS (SELECT doc_id, term, term_count::DOUBLE AS value FROM counts WHERE n_words = 1), {_PAIRS}
SELECT * FROM pairs WHERE left_term < right_term"""

CORRELATED_TERM_PAIRS = f"WITH {_STRONG_PAIRS} SELECT * FROM strong"

CORRELATED_TERM_GROUPS = f"""WITH RECURSIVE {_STRONG_PAIRS},
reachable(origin, term) AS (
    SELECT term, term FROM vocabulary
    UNION SELECT origin, right_term FROM reachable JOIN strong ON left_term = term
)
SELECT origin AS term, first(reachable.term ORDER BY doc_count DESC, n_words DESC, reachable.term) AS leader,
       count(*) AS group_size
FROM reachable JOIN vocabulary USING (term) GROUP BY origin"""
