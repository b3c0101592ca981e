SELECT merchant_id, row_number() OVER by_value AS value_rank, total::DOUBLE AS order_value, is_listed,
       (sum(total) OVER by_value)::DOUBLE / (sum(total) OVER ())::DOUBLE AS cumulative_share,
       (sum(CASE WHEN is_listed THEN total ELSE 0 END) OVER by_value)::DOUBLE / (sum(total) OVER ())::DOUBLE
           AS listed_cumulative_share
FROM (
    SELECT merchant_id, sum(amount) AS total, merchant_id IN (SELECT merchant_id FROM report_target) AS is_listed
    FROM purchase WHERE merchant_id IS NOT NULL GROUP BY merchant_id HAVING total > 0
)
WINDOW by_value AS (ORDER BY total DESC, merchant_id)
