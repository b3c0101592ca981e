-- uses: listed_records, report_cells
SELECT record_no AS page_no, merchant_id,
       coalesce(merchant_name, 'N/A') || ' (Merchant ID: ' || merchant_id || ')' AS heading,
       report_cells.* EXCLUDE merchant_id
FROM listed_records JOIN report_cells USING (merchant_id)
