-- uses: return_articles
WITH happenings AS (
    SELECT merchant_id, "timestamp" AS time_ms, order_id, amount, decision FROM purchase
    UNION ALL BY NAME
    SELECT merchant_id, "timestamp" AS time_ms, id AS line_id
    FROM purchase JOIN cart_item USING (merchant_id) WHERE purchase_order = order_id
    UNION ALL BY NAME
    SELECT merchant_id, initiated_at AS time_ms, return_id, article_value FROM return_articles
    UNION ALL BY NAME
    SELECT merchant_id, updated_at AS time_ms, review_status FROM return_articles WHERE review_status IN (1, 2)
)
SELECT merchant_id, CASE WHEN time_ms BETWEEN 0 AND 253402300799999 THEN epoch_ms(time_ms)::DATE END AS fact_date,
       count(order_id) AS order_count, coalesce(sum(amount), 0)::DOUBLE AS order_value,
       count(*) FILTER (decision = 'REVIEW') AS review_count, count(DISTINCT line_id) AS order_line_count,
       count(DISTINCT return_id) AS return_count, coalesce(sum(article_value), 0)::DOUBLE AS return_value,
       count(*) FILTER (review_status = 1) AS approve_count, count(*) FILTER (review_status = 2) AS decline_count
FROM happenings
WHERE merchant_id IS NOT NULL
GROUP BY ALL
