-- uses: list_entries, report_windows, health_by_window
SELECT *, review_count / nullif(order_count, 0) AS review_rate, return_value / nullif(order_value, 0) AS return_rate
FROM (
    SELECT file_id, window_name, count(members.merchant_id) AS member_count, count(order_count) AS reported_count,
           coalesce(sum(order_count), 0)::BIGINT AS order_count,
           coalesce(sum(review_count), 0)::BIGINT AS review_count,
           coalesce(sum(order_value), 0)::DOUBLE AS order_value,
           coalesce(sum(return_value), 0)::DOUBLE AS return_value
    FROM (SELECT file_id, window_name FROM merchant_list_file, report_windows)
    LEFT JOIN (SELECT DISTINCT file_id, merchant_id FROM list_entries) members USING (file_id)
    LEFT JOIN health_by_window USING (merchant_id, window_name)
    GROUP BY file_id, window_name
)
