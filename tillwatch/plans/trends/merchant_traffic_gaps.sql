WITH gaps AS (
    SELECT merchant_id, start_ms, lead(start_ms) OVER (PARTITION BY merchant_id ORDER BY start_ms) AS next_ms
    FROM (
        SELECT DISTINCT merchant_id, "timestamp" AS start_ms FROM purchase
        WHERE merchant_id IS NOT NULL AND "timestamp" BETWEEN 946684800000 AND 1706659200000
    )
), usual AS (
    SELECT merchant_id, list_sort(list(next_ms - start_ms))[(count(*) + 1) // 2] AS usual_gap_ms
    FROM gaps WHERE next_ms IS NOT NULL GROUP BY merchant_id
)
SELECT merchant_id, start_ms, coalesce(next_ms, 1706659200000) AS end_ms, usual_gap_ms, next_ms IS NULL AS is_open
FROM gaps JOIN usual USING (merchant_id)
WHERE end_ms - start_ms >= greatest(6 * 3600000, 20 * usual_gap_ms)
