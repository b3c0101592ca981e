WITH orders AS (
    SELECT order_id, merchant_id, amount FROM purchase WHERE merchant_id IS NOT NULL AND amount > 0
), medians AS (
    SELECT merchant_id, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount FROM orders GROUP BY merchant_id
), deviations AS (
    SELECT merchant_id, median_amount,
           list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2]::DECIMAL(12, 2) AS median_deviation
    FROM orders JOIN medians USING (merchant_id) GROUP BY merchant_id, median_amount
)
SELECT * FROM orders JOIN deviations USING (merchant_id)
WHERE median_deviation > 0 AND amount - median_amount > 20 * median_deviation
