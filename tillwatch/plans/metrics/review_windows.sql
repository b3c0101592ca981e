-- uses: purchase_windows
SELECT merchant_id, COLUMNS('^review_count_') FROM purchase_windows
