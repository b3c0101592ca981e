WITH orders AS (
    SELECT merchant_id, "timestamp" >= 1706659200000 - 86400000 AS is_recent,
           (decision IS NOT DISTINCT FROM 'REVIEW')::INT AS reviewed
    FROM purchase WHERE merchant_id IS NOT NULL AND "timestamp" >= 1706659200000 - 8 * 86400000
), rates AS (
    SELECT merchant_id, count(*) FILTER (is_recent) AS recent_orders, count(*) FILTER (NOT is_recent) AS base_orders,
           avg(reviewed) FILTER (is_recent) AS recent_rate, avg(reviewed) FILTER (NOT is_recent) AS base_rate,
           avg(reviewed) AS p
    FROM orders GROUP BY merchant_id HAVING recent_orders > 0 AND base_orders > 0
)
SELECT * EXCLUDE p,
       (recent_rate - base_rate) / nullif(sqrt(p * (1 - p) * (1 / recent_orders + 1 / base_orders)), 0) AS z_score,
       coalesce(round(abs(z_score), 6) >= 3, false) AS is_alert
FROM rates
