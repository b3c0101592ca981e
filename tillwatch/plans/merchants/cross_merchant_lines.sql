SELECT o.merchant_id AS order_merchant_id, line.merchant_id AS line_merchant_id,
       count(DISTINCT line.id) AS line_count, count(DISTINCT o.order_id) AS order_count
FROM purchase o JOIN cart_item line ON line.purchase_order = o.order_id AND line.merchant_id <> o.merchant_id
GROUP BY ALL
