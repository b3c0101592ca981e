-- uses: orders_by_window
WITH shares AS (
    SELECT *, order_count / nullif(sum(order_count) OVER (PARTITION BY window_name), 0) AS share
    FROM orders_by_window
)
SELECT merchant_id, today.share AS share_now, earlier.share AS share_wow,
       coalesce(today.review_rate, earlier.review_rate) AS rate_now,
       coalesce(earlier.review_rate, today.review_rate) AS rate_wow,
       (rate_wow - rate_now) * (share_now + share_wow) / 2 AS rate_effect,
       (share_wow - share_now) * (rate_now + rate_wow) / 2 AS mix_effect
FROM (FROM shares WHERE window_name = 'now') today
JOIN (FROM shares WHERE window_name = 'wow') earlier USING (merchant_id)
WHERE share_now + share_wow > 0
