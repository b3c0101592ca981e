-- uses: report_windows, windowed_purchases, return_articles
SELECT window_name,
       coalesce(active_merchants, 0) AS active_merchants,
       coalesce(unique_customers, 0) AS unique_customers,
       coalesce(order_count, 0) AS order_count,
       order_value, review_rate,
       coalesce(return_count, 0) AS return_count,
       return_value,
       coalesce(return_value, 0) / nullif(order_value, 0) AS return_rate
FROM report_windows
LEFT JOIN (
    SELECT window_name, count(DISTINCT merchant_id) AS active_merchants,
           count(DISTINCT customer_id) AS unique_customers, count(*) AS order_count,
           sum(amount)::DOUBLE AS order_value,
           count(CASE WHEN decision = 'REVIEW' THEN 1 END) / count(*) AS review_rate
    FROM windowed_purchases WHERE inside GROUP BY ALL
) USING (window_name)
LEFT JOIN (
    SELECT window_name, count(DISTINCT return_id) AS return_count, sum(article_value)::DOUBLE AS return_value
    FROM return_articles, report_windows WHERE initiated_at BETWEEN lo AND hi OR is_global GROUP BY ALL
) USING (window_name)
