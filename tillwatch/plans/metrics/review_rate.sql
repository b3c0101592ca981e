-- uses: purchase_windows
SELECT merchant_id, COLUMNS('^review_rate_') FROM purchase_windows
