-- uses: current_requests, report_windows
SELECT merchant_id, window_name,
       count(*) FILTER (review_status = 1 AND (updated_at BETWEEN lo AND hi OR is_global)) AS approved_requests,
       count(*) FILTER (review_status = 2 AND (updated_at BETWEEN lo AND hi OR is_global)) AS declined_requests,
       approved_requests / nullif(approved_requests + declined_requests, 0) AS approval_rate
FROM current_requests, report_windows
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id, window_name
