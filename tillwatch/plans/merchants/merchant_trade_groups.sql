-- uses: cross_merchant_lines
WITH RECURSIVE traders AS (
    SELECT merchant_id, count(order_id) AS orders
    FROM (SELECT merchant_id, order_id FROM purchase UNION ALL SELECT merchant_id, NULL FROM cart_item)
    WHERE merchant_id IS NOT NULL GROUP BY merchant_id
), links(one, other) AS (
    SELECT order_merchant_id, line_merchant_id FROM cross_merchant_lines
    UNION ALL
    SELECT line_merchant_id, order_merchant_id FROM cross_merchant_lines
), reach(merchant_id, reached) AS (
    SELECT merchant_id, merchant_id FROM traders
    UNION
    SELECT merchant_id, other FROM reach JOIN links ON one = reached
)
SELECT merchant_id, group_id, count(*) OVER whole_group AS group_size,
       (sum(orders) OVER whole_group)::BIGINT AS group_order_count
FROM (SELECT merchant_id, min(reached) AS group_id FROM reach GROUP BY merchant_id) JOIN traders USING (merchant_id)
WINDOW whole_group AS (PARTITION BY group_id)
