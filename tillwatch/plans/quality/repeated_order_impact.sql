WITH orders AS (
    SELECT merchant_id, count(*) AS all_rows, count(DISTINCT purchase) AS different_rows, sum(amount) AS total,
           first(amount ORDER BY "timestamp" DESC NULLS LAST, amount DESC NULLS LAST) AS latest_amount
    FROM purchase WHERE merchant_id IS NOT NULL GROUP BY merchant_id, order_id
)
SELECT merchant_id, sum(all_rows)::BIGINT AS row_count, count(*) AS order_count,
       row_count - sum(different_rows)::BIGINT AS copy_rows,
       count(*) FILTER (different_rows > 1) AS conflicting_orders,
       sum(total)::DOUBLE AS reported_value, sum(latest_amount)::DOUBLE AS current_value
FROM orders
GROUP BY merchant_id
HAVING max(all_rows) > 1
