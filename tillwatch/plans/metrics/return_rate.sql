-- uses: merchant_health
SELECT merchant_id, COLUMNS('^return_rate_') FROM merchant_health
