-- uses: merchant_health
SELECT merchant_id, size_band,
       return_rate,
       CASE WHEN return_rate IS NOT NULL
            THEN (rank() OVER (peers ORDER BY return_rate NULLS LAST) - 1) / count(return_rate) OVER peers
       END AS return_rate_standing,
       median(return_rate) OVER peers AS return_rate_peer_median,
       review_rate,
       (rank() OVER (peers ORDER BY review_rate) - 1) / count(*) OVER peers AS review_rate_standing,
       median(review_rate) OVER peers AS review_rate_peer_median
FROM (
    SELECT merchant_id, length(order_count_global::VARCHAR)::INT AS size_band,
           return_rate_global + 0 AS return_rate, review_rate_global AS review_rate
    FROM merchant_health
)
WINDOW peers AS (PARTITION BY size_band)
