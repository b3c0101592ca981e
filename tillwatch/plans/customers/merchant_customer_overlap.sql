WITH visits AS (
    SELECT merchant_id, customer_id, count(*) OVER (PARTITION BY merchant_id) AS customers
    FROM (SELECT DISTINCT merchant_id, customer_id FROM purchase WHERE merchant_id NOTNULL AND customer_id NOTNULL)
), pairs AS (
    SELECT a.merchant_id, b.merchant_id AS other_merchant_id, count(*) AS shared_customers,
           count(*) / (a.customers + b.customers - count(*)) AS similarity
    FROM visits a JOIN visits b ON a.customer_id = b.customer_id AND a.merchant_id <> b.merchant_id
    GROUP BY a.merchant_id, b.merchant_id, a.customers, b.customers
)
SELECT merchant_id,
       (row_number() OVER (PARTITION BY merchant_id ORDER BY similarity DESC, other_merchant_id))::INT AS peer_rank,
       other_merchant_id, shared_customers, similarity
FROM pairs
QUALIFY peer_rank <= 5
