SELECT list_position, merchant_id,
       CASE WHEN count(merchant.id) > 0 THEN min(name) ELSE 'Unknown' END AS merchant_name,
       count(merchant.id) > 0 AS is_known
FROM report_target LEFT JOIN merchant ON merchant.id = merchant_id
GROUP BY list_position, merchant_id
