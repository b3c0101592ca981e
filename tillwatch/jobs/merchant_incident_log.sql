-- uses: merchant_traffic_gaps, daily_volume_anomalies, sliding_review_alerts
WITH alerts AS (
    SELECT merchant_id, start_ms, end_ms, 'outage' AS kind FROM merchant_traffic_gaps
    UNION ALL
    SELECT merchant_id, epoch_ms(order_date), epoch_ms(order_date + 1), if(z_score > 0, 'surge', 'slump')
    FROM daily_volume_anomalies
    UNION ALL
    SELECT merchant_id, window_start_ms, window_start_ms + 86400000, 'review_spike' FROM sliding_review_alerts
), beginnings AS (
    SELECT DISTINCT merchant_id, start_ms FROM alerts
    WHERE NOT EXISTS (
        FROM alerts earlier
        WHERE earlier.merchant_id = alerts.merchant_id AND earlier.start_ms < alerts.start_ms
          AND earlier.end_ms >= alerts.start_ms
    )
), incidents AS (
    SELECT b.merchant_id, b.start_ms, max(end_ms) AS end_ms, string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds,
           count(*) AS alert_count
    FROM alerts a ASOF JOIN beginnings b ON a.merchant_id = b.merchant_id AND a.start_ms >= b.start_ms
    GROUP BY ALL
)
SELECT i.*, count(order_id) AS order_count, 1706659200000 BETWEEN start_ms AND end_ms AS is_ongoing
FROM incidents i
LEFT JOIN purchase p ON p.merchant_id = i.merchant_id AND "timestamp" >= start_ms AND "timestamp" < end_ms
GROUP BY ALL
