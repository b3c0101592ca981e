-- uses: health_by_window
WITH exact AS (
    SELECT merchant_id, window_name, coalesce(COLUMNS('_(count|value)$'), 0)::DECIMAL(37, 2) FROM health_by_window
), moves AS (
    SELECT merchant_id, metric,
           max(CASE window_name WHEN 'now' THEN level END) AS level_now,
           max(CASE window_name WHEN 'wow' THEN level END) AS level_wow,
           level_wow - level_now AS difference,
           CASE WHEN difference > 0 THEN 'fall' ELSE 'rise' END AS direction
    FROM exact UNPIVOT (level FOR metric IN (COLUMNS('_(count|value)$')))
    GROUP BY merchant_id, metric
)
SELECT metric, direction,
       (row_number() OVER (PARTITION BY metric, direction ORDER BY abs(difference) DESC, merchant_id))::INT
           AS mover_rank,
       merchant_id, level_now::DOUBLE AS now_value, level_wow::DOUBLE AS wow_value, difference::DOUBLE AS delta
FROM moves
WHERE difference <> 0
QUALIFY mover_rank <= 20
