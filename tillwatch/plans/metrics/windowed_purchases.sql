-- uses: report_windows
-- Every purchase row beside every window, with whether it lies inside.
SELECT purchase.*, window_name, coalesce("timestamp" BETWEEN lo AND hi OR is_global, false) AS inside
FROM purchase, report_windows
