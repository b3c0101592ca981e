-- uses: metrics_long
SELECT merchant_id, metric,
       max(CASE window_name WHEN 'now' THEN metric_value END) AS now_value,
       max(CASE window_name WHEN 'wow' THEN metric_value END) AS wow_value,
       wow_value - now_value AS delta
FROM metrics_long
GROUP BY merchant_id, metric
