-- uses: orders_by_window
SELECT merchant_id,
       w_7d.unique_customers AS unique_customers_7d, w_wow.unique_customers AS unique_customers_wow,
       w_now.unique_customers AS unique_customers_now, w_global.unique_customers AS unique_customers_global
FROM (FROM orders_by_window WHERE window_name = '7d') w_7d
JOIN (FROM orders_by_window WHERE window_name = 'wow') w_wow USING (merchant_id)
JOIN (FROM orders_by_window WHERE window_name = 'now') w_now USING (merchant_id)
JOIN (FROM orders_by_window WHERE window_name = 'global') w_global USING (merchant_id)
