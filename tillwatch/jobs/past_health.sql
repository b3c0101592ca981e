-- uses: report_windows, return_articles
-- The metrics per run date, merchant and window, over the rows that existed at the date's midnight.
WITH runs AS (
    SELECT DATE '2024-01-31' - days_back::INT AS run_date, 1706659200000 - days_back * 86400000 AS run_ms,
           window_name, lo - days_back * 86400000 AS lo, hi - days_back * 86400000 AS hi, is_global
    FROM range(30) AS past(days_back), report_windows
), orders_then AS (
    SELECT *, "timestamp" BETWEEN lo AND hi OR is_global AS inside
    FROM purchase, runs WHERE coalesce("timestamp", run_ms) <= run_ms
), articles_then AS (
    SELECT *, initiated_at BETWEEN lo AND hi OR is_global AS opened,
           (updated_at BETWEEN lo AND hi OR is_global) AND coalesce(updated_at, run_ms) <= run_ms AS decided
    FROM return_articles, runs WHERE coalesce(initiated_at, run_ms) <= run_ms
)
SELECT *, review_count / nullif(order_count, 0) AS review_rate,
       coalesce(return_value, 0)::DOUBLE / nullif(order_value, 0)::DOUBLE AS return_rate
FROM (
    SELECT run_date, merchant_id, window_name, count(*) FILTER (inside) AS order_count,
           sum(amount) FILTER (inside) AS order_value,
           count(*) FILTER (inside AND decision = 'REVIEW') AS review_count
    FROM orders_then GROUP BY ALL
)
JOIN (
    SELECT run_date, merchant_id, window_name, count(DISTINCT id) FILTER (inside) AS order_line_count
    FROM orders_then JOIN cart_item USING (merchant_id) WHERE purchase_order = order_id GROUP BY ALL
) USING (run_date, merchant_id, window_name)
LEFT JOIN (
    SELECT run_date, merchant_id, window_name, count(DISTINCT return_id) FILTER (opened) AS return_count,
           sum(article_value) FILTER (opened) AS return_value,
           count(*) FILTER (decided AND review_status = 1) AS approve_count,
           count(*) FILTER (decided AND review_status = 2) AS decline_count
    FROM articles_then GROUP BY ALL
) USING (run_date, merchant_id, window_name)
