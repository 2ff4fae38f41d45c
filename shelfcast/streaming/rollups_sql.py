"""DuckDB reference queries for the `shelfcast.streaming.rollups` tables after all sales have been processed."""

from shelfcast.sources.inputs_sql import SALES

STREAM_MONTHLY_ROLLUP = f"WITH {SALES} SELECT * FROM monthly"

STREAM_MONTHLY_TREND = f"""WITH {SALES}
SELECT period, coalesce(sum(item_cnt_day), 0) AS units, count(DISTINCT (shop_id, item_id)) AS active_series,
       count(*) AS n_rows, count(*) FILTER (load_date > last_day(sale_day) + 1) AS n_late
FROM sales GROUP BY period"""
