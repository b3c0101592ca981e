-- uses: merchant_health, merchant_names
-- The list entries that have a metrics row, numbered in list order.
SELECT row_number() OVER (ORDER BY list_position) AS record_no, merchant_health.*, merchant_name
FROM merchant_names JOIN merchant_health USING (merchant_id)
