SELECT merchant_id, ("timestamp" // 3600000 - hours_back) * 3600000 AS window_start_ms, count(*) AS order_count,
       count(*) FILTER (decision = 'REVIEW') AS review_count, review_count / order_count AS review_rate
FROM purchase, range(24) AS starts(hours_back)
WHERE merchant_id IS NOT NULL AND "timestamp" BETWEEN 946684800000 AND 253402300799999
GROUP BY merchant_id, window_start_ms
HAVING order_count >= 10 AND 10 * review_count >= 3 * order_count
