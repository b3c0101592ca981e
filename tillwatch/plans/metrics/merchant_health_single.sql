-- uses: merchant_health
SELECT * FROM merchant_health
WHERE merchant_id = (SELECT arg_min(merchant_id, list_position) FROM report_target)
