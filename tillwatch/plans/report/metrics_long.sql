-- uses: merchant_health
SELECT merchant_id,
       regexp_extract(name, '(.*)_', 1) AS metric,
       regexp_extract(name, '[^_]*$') AS window_name,
       metric_value
FROM (SELECT merchant_id, COLUMNS(* EXCLUDE merchant_id)::DOUBLE FROM merchant_health)
UNPIVOT INCLUDE NULLS (metric_value FOR name IN (COLUMNS(* EXCLUDE merchant_id)))
