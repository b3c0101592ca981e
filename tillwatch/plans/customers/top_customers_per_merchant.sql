WITH spending AS (
    SELECT merchant_id, customer_id, count(*) AS order_count, coalesce(sum(amount), 0) AS spent,
           sum(sum(amount)) OVER (PARTITION BY merchant_id) AS spent_by_all
    FROM purchase WHERE merchant_id IS NOT NULL GROUP BY merchant_id, customer_id
)
SELECT merchant_id,
       (row_number() OVER (PARTITION BY merchant_id ORDER BY spent DESC, customer_id))::INT AS customer_rank,
       customer_id, order_count, spent::DOUBLE AS order_value,
       order_value / nullif(spent_by_all, 0)::DOUBLE AS value_share
FROM spending
WHERE customer_id IS NOT NULL
QUALIFY customer_rank <= 5
