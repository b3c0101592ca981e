-- uses: windowed_purchases
SELECT o.merchant_id, window_name, count(DISTINCT CASE WHEN inside THEN line.id END) AS order_line_count
FROM windowed_purchases o
JOIN cart_item line ON line.merchant_id = o.merchant_id AND line.purchase_order = o.order_id
GROUP BY ALL
