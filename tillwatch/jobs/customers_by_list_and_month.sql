-- uses: list_entries, dated_purchases
-- The exact numbers that approx_customer_rollup estimates.
SELECT file_id, date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM (SELECT DISTINCT file_id, merchant_id FROM list_entries) JOIN dated_purchases USING (merchant_id)
GROUP BY ALL
