-- uses: list_entries
SELECT *, CASE WHEN merchant_id IS NULL THEN 'invalid'
               WHEN row_number() OVER (PARTITION BY file_id, merchant_id ORDER BY entry_no) > 1 THEN 'repeat'
               WHEN merchant_id NOT IN (SELECT id FROM merchant) THEN 'unknown'
               ELSE 'ok' END AS status
FROM list_entries
