-- uses: current_requests
SELECT merchant_id, outcome, len(waits) AS request_count, list_avg(waits) AS mean_wait_ms,
       waits[(request_count + 1) // 2] AS p50_wait_ms, waits[(9 * request_count + 9) // 10] AS p90_wait_ms,
       waits[request_count] AS max_wait_ms
FROM (
    SELECT merchant_id, ['approved', 'declined'][review_status] AS outcome,
           list_sort(list(updated_at - initiated_at)) AS waits
    FROM current_requests
    WHERE merchant_id IS NOT NULL AND review_status IN (1, 2) AND initiated_at BETWEEN 0 AND updated_at
    GROUP BY ALL
)
