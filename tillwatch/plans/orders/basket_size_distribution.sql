SELECT merchant_id, own_lines, count(*) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY merchant_id) AS order_share
FROM (
    SELECT o.merchant_id, count(DISTINCT line.id) AS own_lines
    FROM purchase o LEFT JOIN cart_item line ON line.merchant_id = o.merchant_id AND line.purchase_order = o.order_id
    WHERE o.merchant_id IS NOT NULL GROUP BY o.merchant_id, o.order_id
)
GROUP BY merchant_id, own_lines
