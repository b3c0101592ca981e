-- uses: orders_by_window
SELECT merchant_id,
       w_7d.order_count AS order_count_7d, w_wow.order_count AS order_count_wow,
       w_now.order_count AS order_count_now, w_global.order_count AS order_count_global,
       w_7d.order_value::DOUBLE AS order_value_7d, w_wow.order_value::DOUBLE AS order_value_wow,
       w_now.order_value::DOUBLE AS order_value_now, w_global.order_value::DOUBLE AS order_value_global,
       w_7d.review_count AS review_count_7d, w_wow.review_count AS review_count_wow,
       w_now.review_count AS review_count_now, w_global.review_count AS review_count_global,
       w_7d.review_rate AS review_rate_7d, w_wow.review_rate AS review_rate_wow,
       w_now.review_rate AS review_rate_now, w_global.review_rate AS review_rate_global
FROM (FROM orders_by_window WHERE window_name = '7d') w_7d
JOIN (FROM orders_by_window WHERE window_name = 'wow') w_wow USING (merchant_id)
JOIN (FROM orders_by_window WHERE window_name = 'now') w_now USING (merchant_id)
JOIN (FROM orders_by_window WHERE window_name = 'global') w_global USING (merchant_id)
