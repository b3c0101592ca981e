WITH orders AS (
    SELECT *, CASE WHEN "timestamp" BETWEEN 0 AND 253402300799999 THEN epoch_ms("timestamp") END AS placed
    FROM purchase WHERE merchant_id IS NOT NULL
), periods AS (
    SELECT *, 'week' AS grain, date_trunc('week', placed)::DATE AS period_start FROM orders WHERE placed NOTNULL
    UNION ALL
    SELECT *, 'month', date_trunc('month', placed)::DATE FROM orders WHERE placed NOTNULL
    UNION ALL
    SELECT *, 'all', NULL FROM orders
)
SELECT merchant_id, grain, period_start, count(*) AS order_count, sum(amount)::DOUBLE AS order_value,
       count(CASE WHEN decision = 'REVIEW' THEN 1 END) AS review_count,
       count(DISTINCT customer_id) AS unique_customers
FROM periods
GROUP BY grain, period_start, ROLLUP (merchant_id)
