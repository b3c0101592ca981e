-- One row per return.
SELECT DISTINCT ON (return_id) *
FROM return_request
ORDER BY updated_at DESC NULLS LAST, review_status DESC NULLS LAST,
         merchant_id DESC NULLS LAST, initiated_at DESC NULLS LAST
