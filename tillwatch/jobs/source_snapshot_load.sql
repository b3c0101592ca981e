WITH faults(table_name, is_missing, has_bad_time, is_negative, copy_no) AS (
    SELECT 'purchase', order_id ISNULL OR merchant_id ISNULL OR "timestamp" ISNULL OR amount ISNULL,
           "timestamp" NOT BETWEEN 946684800000 AND 1706659200000, amount < 0,
           row_number() OVER (PARTITION BY order_id, merchant_id, customer_id, "timestamp", amount, decision)
    FROM purchase
    UNION ALL
    SELECT 'cart_item', id ISNULL OR purchase_order ISNULL OR merchant_id ISNULL, false, false,
           row_number() OVER (PARTITION BY id, purchase_order, merchant_id)
    FROM cart_item
    UNION ALL
    SELECT 'return_request', return_id ISNULL OR merchant_id ISNULL OR initiated_at ISNULL,
           initiated_at NOT BETWEEN 946684800000 AND 1706659200000
               OR updated_at NOT BETWEEN initiated_at AND 1706659200000,
           false,
           row_number() OVER (PARTITION BY return_id, merchant_id, initiated_at, updated_at, review_status)
    FROM return_request
    UNION ALL
    SELECT 'return_details', return_id ISNULL OR amount ISNULL OR quantity ISNULL, false, amount < 0 OR quantity < 0, 1
    FROM return_details
)
SELECT table_name,
       CASE WHEN is_missing THEN 'missing_value' WHEN has_bad_time THEN 'bad_time' WHEN is_negative THEN 'negative'
            WHEN copy_no > 1 THEN 'copy' ELSE 'ok' END AS outcome,
       count(*) AS row_count
FROM faults
GROUP BY ALL
