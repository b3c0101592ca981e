SELECT list_position, merchant_id,
       CASE WHEN EXISTS (FROM purchase WHERE purchase.merchant_id = entry.merchant_id)
            THEN 'no_own_lines' ELSE 'no_purchases' END AS reason
FROM report_target entry
ANTI JOIN (
    SELECT merchant_id FROM purchase JOIN cart_item USING (merchant_id) WHERE purchase_order = order_id
) USING (merchant_id)
