-- uses: listed_records
SELECT * REPLACE (nullif(merchant_name, '') AS merchant_name) FROM listed_records
