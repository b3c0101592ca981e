-- uses: dated_purchases
WITH visits AS (
    SELECT merchant_id, customer_id, date_trunc('week', order_date)::DATE AS week,
           min(week) OVER (PARTITION BY merchant_id, customer_id) AS cohort_week
    FROM dated_purchases WHERE customer_id IS NOT NULL
)
SELECT merchant_id, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM visits
JOIN (SELECT merchant_id, cohort_week, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL)
    USING (merchant_id, cohort_week)
GROUP BY merchant_id, cohort_week, weeks_later, cohort_size
