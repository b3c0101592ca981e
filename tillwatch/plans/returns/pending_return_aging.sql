-- uses: current_requests
SELECT merchant_id,
       CASE WHEN age_days IS NULL THEN 'unknown' WHEN age_days < 1 THEN 'under_1d' WHEN age_days < 7 THEN 'under_7d'
            WHEN age_days < 30 THEN 'under_30d' ELSE 'from_30d' END AS age_band,
       count(DISTINCT waiting.return_id) AS request_count,
       count(*) FILTER (article.return_id IS NULL) AS without_details,
       coalesce(sum(amount::DECIMAL(28, 2) * quantity), 0)::DOUBLE AS pending_value
FROM (
    SELECT *, (1706659200000::HUGEINT - initiated_at) // 86400000 AS age_days
    FROM current_requests WHERE merchant_id IS NOT NULL AND coalesce(review_status, 0) NOT IN (1, 2)
) waiting
LEFT JOIN return_details article ON article.return_id = waiting.return_id
GROUP BY ALL
