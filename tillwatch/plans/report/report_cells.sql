-- uses: metrics_long, wow_delta
WITH numbers AS (
    SELECT merchant_id, metric, window_name, metric_value AS number FROM metrics_long WHERE window_name <> 'wow'
    UNION ALL
    SELECT merchant_id, metric, 'wow', delta FROM wow_delta
), parts AS (
    SELECT *, printf('%.2f', abs(number)) AS plain,
           ltrim(reverse(regexp_replace(reverse(plain[:-4]), '(\d{3})', '\1,', 'g')), ',') AS whole,
           whole || plain[-3:] AS digits
    FROM numbers
), cells AS (
    SELECT *, CASE WHEN number IS NULL THEN 'N/A'
                   WHEN number < 0 THEN '-' || digits
                   WHEN number > 0 AND window_name = 'wow' THEN '+' || digits
                   WHEN metric LIKE '%count' THEN whole
                   WHEN metric LIKE '%value' THEN '$' || digits
                   ELSE digits || '%' END AS cell
    FROM parts
)
SELECT merchant_id,
       list_position(['order_count', 'order_line_count', 'return_count', 'order_value', 'return_value',
                      'approve_count', 'decline_count', 'return_rate', 'review_count', 'review_rate'],
                     metric) AS metric_no,
       array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(metric, '_')], ' ') AS label,
       max(CASE window_name WHEN 'now' THEN cell END) AS cell_now,
       max(CASE window_name WHEN '7d' THEN cell END) AS cell_7d,
       max(CASE window_name WHEN 'wow' THEN cell END) AS cell_wow,
       max(CASE window_name WHEN 'global' THEN cell END) AS cell_global
FROM cells
GROUP BY merchant_id, metric
