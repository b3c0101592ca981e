-- Every pair of a request row and one of its detail rows.
SELECT return_request.*, amount::DECIMAL(28, 2) * quantity AS article_value
FROM return_request JOIN return_details USING (return_id)
