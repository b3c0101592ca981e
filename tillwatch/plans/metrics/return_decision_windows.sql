-- uses: return_windows
SELECT merchant_id, COLUMNS('^(approve|decline)_count_') FROM return_windows
