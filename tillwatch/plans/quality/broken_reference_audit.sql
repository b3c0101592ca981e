WITH orphans(problem, key_value) AS (
    SELECT 'line_without_order', purchase_order FROM cart_item ANTI JOIN purchase ON order_id = purchase_order
    UNION ALL
    SELECT 'order_without_lines', order_id FROM purchase ANTI JOIN cart_item ON order_id = purchase_order
    UNION ALL
    SELECT 'details_without_request', return_id FROM return_details ANTI JOIN return_request USING (return_id)
    UNION ALL
    SELECT 'request_without_details', return_id FROM return_request ANTI JOIN return_details USING (return_id)
    UNION ALL
    SELECT 'order_without_merchant', merchant_id FROM purchase ANTI JOIN merchant ON id = merchant_id
    UNION ALL
    SELECT 'request_without_merchant', merchant_id FROM return_request ANTI JOIN merchant ON id = merchant_id
)
SELECT problem, key_value, count(*) AS row_count FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
