WITH changes AS (
    SELECT DISTINCT return_id, change_id, updated_at,
           CASE WHEN change_type = 'D' THEN 'deleted' WHEN review_status = 1 THEN 'approved'
                WHEN review_status = 2 THEN 'declined' ELSE 'undecided' END AS state
    FROM return_change
), runs AS (
    SELECT return_id, state, min(change_id) AS from_change_id, first(updated_at ORDER BY change_id) AS since_ms,
           count(*) AS change_count, CASE WHEN state IN ('approved', 'declined') THEN state END AS decision
    FROM (
        SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY change_id)
                  - row_number() OVER (PARTITION BY return_id, state ORDER BY change_id) AS island
        FROM changes
    )
    GROUP BY return_id, state, island
)
SELECT return_id, (row_number() OVER in_order)::INT AS version_no, state, from_change_id,
       lead(from_change_id) OVER in_order AS to_change_id, since_ms, change_count,
       coalesce(decision <> lag(decision IGNORE NULLS) OVER in_order, false) AS is_reversal
FROM runs
WINDOW in_order AS (PARTITION BY return_id ORDER BY from_change_id)
