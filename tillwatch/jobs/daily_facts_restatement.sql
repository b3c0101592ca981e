WITH requests AS (
    SELECT *, false AS is_new FROM return_request
    UNION ALL
    SELECT *, true FROM return_request ANTI JOIN return_change USING (return_id)
    UNION ALL
    SELECT return_id, merchant_id, initiated_at, updated_at, review_status, true
    FROM (SELECT DISTINCT ON (return_id) * FROM return_change ORDER BY change_id DESC)
    WHERE change_type <> 'D'
), articles AS (
    SELECT *, CASE WHEN initiated_at BETWEEN 0 AND 253402300799999 THEN epoch_ms(initiated_at)::DATE END AS opened,
           CASE WHEN updated_at BETWEEN 0 AND 253402300799999 THEN epoch_ms(updated_at)::DATE END AS decided
    FROM requests JOIN return_details USING (return_id)
    WHERE merchant_id IS NOT NULL
), terms AS (
    SELECT merchant_id, opened AS fact_date, is_new, 'return_value' AS metric, amount::DECIMAL(28, 2) * quantity AS term
    FROM articles
    UNION ALL
    SELECT merchant_id, opened, is_new, 'return_count', count(DISTINCT return_id) FROM articles GROUP BY ALL
    UNION ALL
    SELECT merchant_id, decided, is_new, if(review_status = 1, 'approve_count', 'decline_count'), 1
    FROM articles WHERE review_status IN (1, 2)
)
SELECT merchant_id, fact_date, metric, coalesce(sum(term) FILTER (NOT is_new), 0)::DOUBLE AS old_value,
       coalesce(sum(term) FILTER (is_new), 0)::DOUBLE AS new_value
FROM terms
GROUP BY merchant_id, fact_date, metric
HAVING old_value <> new_value
