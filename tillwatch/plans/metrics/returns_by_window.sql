-- uses: report_windows, return_articles
SELECT merchant_id, window_name,
       count(DISTINCT CASE WHEN opened THEN return_id END) AS return_count,
       sum(CASE WHEN opened THEN article_value END) AS return_value,
       count(CASE WHEN decided AND review_status = 1 THEN 1 END) AS approve_count,
       count(CASE WHEN decided AND review_status = 2 THEN 1 END) AS decline_count
FROM (
    SELECT *, initiated_at BETWEEN lo AND hi OR is_global AS opened,
           updated_at BETWEEN lo AND hi OR is_global AS decided
    FROM return_articles, report_windows
)
WHERE merchant_id IS NOT NULL
GROUP BY ALL
