SELECT DISTINCT customer_id, "timestamp" AS order_ms,
       count(*) OVER last_day AS orders_24h,
       count(CASE WHEN decision = 'REVIEW' THEN 1 END) OVER last_day AS reviews_24h,
       coalesce(sum(amount) OVER last_day, 0)::DOUBLE AS value_24h,
       max("timestamp") OVER earlier AS previous_order_ms
FROM purchase
WHERE customer_id IS NOT NULL AND "timestamp" >= 0
WINDOW last_day AS (PARTITION BY customer_id ORDER BY "timestamp" RANGE 86400000 PRECEDING),
       earlier AS (PARTITION BY customer_id ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
