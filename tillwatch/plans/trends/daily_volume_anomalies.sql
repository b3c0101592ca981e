-- uses: dated_purchases
WITH calendar AS (
    SELECT merchant_id, unnest(generate_series(min(order_date), DATE '2024-01-30', INTERVAL 1 DAY))::DATE AS order_date
    FROM dated_purchases GROUP BY merchant_id
), series AS (
    SELECT merchant_id, order_date, count(order_id) AS order_count
    FROM calendar LEFT JOIN dated_purchases USING (merchant_id, order_date) GROUP BY ALL
), baselines AS (
    SELECT *, avg(order_count) OVER four_weeks AS baseline_mean, stddev_pop(order_count) OVER four_weeks AS baseline_sd
    FROM series
    WINDOW four_weeks AS (PARTITION BY merchant_id ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER four_weeks = 28
)
SELECT *, (order_count - baseline_mean) / greatest(baseline_sd, 1) AS z_score
FROM baselines
WHERE abs(z_score) > 3 + 1e-12
