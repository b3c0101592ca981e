-- uses: past_health
SELECT run_date, merchant_id,
       w_7d.order_count AS order_count_7d, w_wow.order_count AS order_count_wow,
       w_now.order_count AS order_count_now, w_global.order_count AS order_count_global,
       w_7d.order_line_count AS order_line_count_7d, w_wow.order_line_count AS order_line_count_wow,
       w_now.order_line_count AS order_line_count_now, w_global.order_line_count AS order_line_count_global,
       w_7d.return_count AS return_count_7d, w_wow.return_count AS return_count_wow,
       w_now.return_count AS return_count_now, w_global.return_count AS return_count_global,
       w_7d.order_value::DOUBLE AS order_value_7d, w_wow.order_value::DOUBLE AS order_value_wow,
       w_now.order_value::DOUBLE AS order_value_now, w_global.order_value::DOUBLE AS order_value_global,
       w_7d.return_value::DOUBLE AS return_value_7d, w_wow.return_value::DOUBLE AS return_value_wow,
       w_now.return_value::DOUBLE AS return_value_now, w_global.return_value::DOUBLE AS return_value_global,
       w_7d.approve_count AS approve_count_7d, w_wow.approve_count AS approve_count_wow,
       w_now.approve_count AS approve_count_now, w_global.approve_count AS approve_count_global,
       w_7d.decline_count AS decline_count_7d, w_wow.decline_count AS decline_count_wow,
       w_now.decline_count AS decline_count_now, w_global.decline_count AS decline_count_global,
       w_7d.return_rate AS return_rate_7d, w_wow.return_rate AS return_rate_wow,
       w_now.return_rate AS return_rate_now, w_global.return_rate AS return_rate_global,
       w_7d.review_count AS review_count_7d, w_wow.review_count AS review_count_wow,
       w_now.review_count AS review_count_now, w_global.review_count AS review_count_global,
       w_7d.review_rate AS review_rate_7d, w_wow.review_rate AS review_rate_wow,
       w_now.review_rate AS review_rate_now, w_global.review_rate AS review_rate_global
FROM (FROM past_health WHERE window_name = '7d') w_7d
JOIN (FROM past_health WHERE window_name = 'wow') w_wow USING (run_date, merchant_id)
JOIN (FROM past_health WHERE window_name = 'now') w_now USING (run_date, merchant_id)
JOIN (FROM past_health WHERE window_name = 'global') w_global USING (run_date, merchant_id)
