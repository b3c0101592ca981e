-- uses: dated_purchases, return_articles
WITH trade AS (
    SELECT merchant_id, order_date AS trade_date, true AS is_order, amount, decision FROM dated_purchases
    UNION ALL BY NAME
    SELECT merchant_id, epoch_ms(initiated_at)::DATE AS trade_date, article_value
    FROM return_articles
    WHERE merchant_id IS NOT NULL AND initiated_at >= 946684800000 AND initiated_at < 1706659200000
)
SELECT merchant_id, trade_date + days_later::INT AS end_date, count(is_order) AS order_count,
       coalesce(sum(amount), 0)::DOUBLE AS order_value,
       coalesce(sum(article_value), 0)::DOUBLE AS return_value,
       count(CASE WHEN decision = 'REVIEW' THEN 1 END) / nullif(order_count, 0) AS review_rate,
       return_value / nullif(order_value, 0) AS return_rate
FROM trade, range(7) AS span(days_later)
WHERE end_date <= DATE '2024-01-30'
GROUP BY merchant_id, end_date
