-- uses: windowed_purchases
-- The amounts whose quantiles approx_order_value_quantiles estimates.
SELECT merchant_id, window_name, list(amount ORDER BY amount) AS amounts
FROM windowed_purchases
WHERE inside AND merchant_id IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
