-- uses: lines_by_window
SELECT merchant_id,
       w_7d.order_line_count AS order_line_count_7d, w_wow.order_line_count AS order_line_count_wow,
       w_now.order_line_count AS order_line_count_now, w_global.order_line_count AS order_line_count_global
FROM (FROM lines_by_window WHERE window_name = '7d') w_7d
JOIN (FROM lines_by_window WHERE window_name = 'wow') w_wow USING (merchant_id)
JOIN (FROM lines_by_window WHERE window_name = 'now') w_now USING (merchant_id)
JOIN (FROM lines_by_window WHERE window_name = 'global') w_global USING (merchant_id)
