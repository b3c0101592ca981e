-- The non-blank pieces of each list file.
SELECT file_id, generate_subscripts(tokens, 1)::INT AS entry_no, unnest(tokens) AS token,
       CASE WHEN regexp_full_match(token, '[0-9]{1,18}') THEN token::BIGINT END AS merchant_id
FROM (
    SELECT file_id, [trim(piece, E' \t\r\n') FOR piece IN string_split(content, ',')] AS pieces,
           [piece FOR piece IN pieces IF piece <> ''] AS tokens
    FROM merchant_list_file
)
