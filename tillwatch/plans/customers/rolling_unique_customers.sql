-- uses: dated_purchases
SELECT days.merchant_id, days.order_date,
       count(DISTINCT customer_id) FILTER (days.order_date - visits.order_date < 1) AS customers_1d,
       count(DISTINCT customer_id) FILTER (days.order_date - visits.order_date < 7) AS customers_7d,
       count(DISTINCT customer_id) AS customers_28d
FROM (SELECT DISTINCT merchant_id, order_date FROM dated_purchases) days
JOIN dated_purchases visits
  ON visits.merchant_id = days.merchant_id AND days.order_date - visits.order_date BETWEEN 0 AND 27
GROUP BY days.merchant_id, days.order_date
