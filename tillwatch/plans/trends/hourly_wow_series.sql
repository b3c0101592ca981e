-- uses: dated_purchases
WITH hours AS (
    SELECT merchant_id, "timestamp" - "timestamp" % 3600000 AS hour_ms, count(*) AS n, sum(amount)::DOUBLE AS total
    FROM dated_purchases GROUP BY ALL
)
SELECT merchant_id, hour_ms,
       coalesce(this.n, 0) AS order_count, coalesce(this.total, 0) AS order_value,
       coalesce(earlier.n, 0) AS wow_order_count, coalesce(earlier.total, 0) AS wow_order_value,
       wow_order_count - order_count AS count_delta
FROM hours this
FULL JOIN (SELECT * REPLACE (hour_ms + 168 * 3600000 AS hour_ms) FROM hours) earlier USING (merchant_id, hour_ms)
WHERE hour_ms < 1706659200000
