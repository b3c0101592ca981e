-- The clocks went back within the week, so 7 and 8 calendar days are 169 and 193 hours.
SELECT merchant_id,
       count(CASE WHEN in_7d THEN 1 END) AS order_count_7d,
       count(CASE WHEN in_wow THEN 1 END) AS order_count_wow,
       count(CASE WHEN in_now THEN 1 END) AS order_count_now,
       count(*) AS order_count_global,
       sum(CASE WHEN in_7d THEN amount END)::DOUBLE AS order_value_7d,
       sum(CASE WHEN in_wow THEN amount END)::DOUBLE AS order_value_wow,
       sum(CASE WHEN in_now THEN amount END)::DOUBLE AS order_value_now,
       sum(amount)::DOUBLE AS order_value_global
FROM (
    SELECT *, 1699358400000::HUGEINT - "timestamp" AS age_ms,
           age_ms <= 24 * 3600000 AS in_now,
           age_ms <= 169 * 3600000 AS in_7d,
           age_ms BETWEEN 169 * 3600000 AND 193 * 3600000 AS in_wow
    FROM purchase
)
WHERE merchant_id IS NOT NULL AND coalesce(age_ms, 0) >= 0
GROUP BY merchant_id
