-- Per line: tokens, empty tokens and characters (code points).
WITH t AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
         END AS tokens
  FROM text_lines
)
SELECT line_id,
       CAST(len(tokens) AS BIGINT) AS tokens,
       CAST(len(list_filter(tokens, lambda x: x = '')) AS BIGINT) AS empty_tokens,
       CAST(length(line) AS BIGINT) AS chars
FROM t
