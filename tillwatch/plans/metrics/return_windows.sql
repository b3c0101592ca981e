-- uses: returns_by_window
SELECT merchant_id,
       w_7d.return_count AS return_count_7d, w_wow.return_count AS return_count_wow,
       w_now.return_count AS return_count_now, w_global.return_count AS return_count_global,
       w_7d.return_value::DOUBLE AS return_value_7d, w_wow.return_value::DOUBLE AS return_value_wow,
       w_now.return_value::DOUBLE AS return_value_now, w_global.return_value::DOUBLE AS return_value_global,
       w_7d.approve_count AS approve_count_7d, w_wow.approve_count AS approve_count_wow,
       w_now.approve_count AS approve_count_now, w_global.approve_count AS approve_count_global,
       w_7d.decline_count AS decline_count_7d, w_wow.decline_count AS decline_count_wow,
       w_now.decline_count AS decline_count_now, w_global.decline_count AS decline_count_global
FROM (FROM returns_by_window WHERE window_name = '7d') w_7d
JOIN (FROM returns_by_window WHERE window_name = 'wow') w_wow USING (merchant_id)
JOIN (FROM returns_by_window WHERE window_name = 'now') w_now USING (merchant_id)
JOIN (FROM returns_by_window WHERE window_name = 'global') w_global USING (merchant_id)
