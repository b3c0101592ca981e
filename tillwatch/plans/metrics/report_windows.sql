-- The four windows as closed ranges. A time t is in one if t BETWEEN lo AND hi OR is_global.
SELECT window_name,
       1706659200000 - from_hours_ago * 3600000::BIGINT AS lo,
       coalesce(1706659200000 - to_hours_ago * 3600000::BIGINT, 9223372036854775807) AS hi,
       from_hours_ago IS NULL AS is_global
FROM (VALUES ('now', 24, NULL), ('7d', 168, NULL), ('wow', 192, 168), ('global', NULL, NULL))
    AS spans(window_name, from_hours_ago, to_hours_ago)
