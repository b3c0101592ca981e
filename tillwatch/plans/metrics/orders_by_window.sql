-- uses: windowed_purchases
SELECT merchant_id, window_name,
       count(CASE WHEN inside THEN 1 END) AS order_count,
       sum(CASE WHEN inside THEN amount END) AS order_value,
       count(CASE WHEN inside AND decision = 'REVIEW' THEN 1 END) AS review_count,
       review_count::DOUBLE / nullif(order_count, 0) AS review_rate,
       count(DISTINCT CASE WHEN inside THEN customer_id END) AS unique_customers
FROM windowed_purchases
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id, window_name
