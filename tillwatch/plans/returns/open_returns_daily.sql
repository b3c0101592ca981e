-- uses: current_requests
WITH lives AS (
    SELECT merchant_id, initiated_at // 86400000 AS opened,
           CASE WHEN review_status IN (1, 2) THEN greatest(initiated_at, updated_at) // 86400000 END AS closed
    FROM current_requests
    WHERE merchant_id IS NOT NULL AND initiated_at >= 946684800000 AND initiated_at < 1706659200000
), days AS (
    SELECT *, unnest(generate_series(opened, least(closed, DATE '2024-01-30' - DATE '1970-01-01'))) AS day_no
    FROM lives
)
SELECT merchant_id, DATE '1970-01-01' + day_no::INT AS backlog_date,
       count(*) FILTER (day_no = opened) AS opened_count, count(*) FILTER (day_no = closed) AS closed_count,
       count(*) FILTER (day_no IS DISTINCT FROM closed) AS open_count
FROM days
GROUP BY ALL
