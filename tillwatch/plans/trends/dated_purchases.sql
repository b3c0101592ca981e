-- The purchase rows with a merchant and a plausible time in a finished day.
SELECT *, epoch_ms("timestamp")::DATE AS order_date
FROM purchase
WHERE merchant_id IS NOT NULL AND "timestamp" >= 946684800000 AND "timestamp" < 1706659200000
