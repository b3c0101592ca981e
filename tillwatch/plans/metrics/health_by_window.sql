-- uses: orders_by_window, lines_by_window, returns_by_window
-- The metrics of each reported merchant and window, with money still exact.
SELECT *, coalesce(return_value, 0)::DOUBLE / nullif(order_value, 0)::DOUBLE AS return_rate
FROM orders_by_window
JOIN lines_by_window USING (merchant_id, window_name)
LEFT JOIN returns_by_window USING (merchant_id, window_name)
