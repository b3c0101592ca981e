WITH orders AS (
    SELECT merchant_id, decision,
           CASE WHEN amount IS NULL THEN 'unknown' WHEN amount <= 0 THEN 'not_positive'
                WHEN amount < 10 THEN 'under_10' WHEN amount < 100 THEN 'under_100'
                WHEN amount < 1000 THEN 'under_1000' ELSE 'from_1000' END AS amount_band,
           translate(trim(decision, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS cleaned
    FROM purchase WHERE merchant_id IS NOT NULL
)
SELECT merchant_id, amount_band, CASE WHEN cleaned <> '' THEN cleaned ELSE '(none)' END AS decision_group,
       count(*) AS order_count, count(*) FILTER (cleaned NOT IN ('', decision)) AS respelled_count,
       count(*) / sum(count(*)) OVER (PARTITION BY merchant_id, amount_band) AS band_share
FROM orders
GROUP BY merchant_id, amount_band, decision_group
