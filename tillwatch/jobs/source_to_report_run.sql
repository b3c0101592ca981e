-- uses: list_entries, report_cells
WITH names AS (SELECT id AS merchant_id, coalesce(min(name), 'N/A') AS name FROM merchant GROUP BY id)
SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY entry_no) AS page_no, merchant_id,
       coalesce(name, 'Unknown') || ' (Merchant ID: ' || merchant_id || ')' AS heading,
       report_cells.* EXCLUDE merchant_id
FROM list_entries JOIN report_cells USING (merchant_id) LEFT JOIN names USING (merchant_id)
