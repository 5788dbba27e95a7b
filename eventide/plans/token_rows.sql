-- One row per token occurrence with its 0-based position.
WITH t AS (
  SELECT line_id,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
         END AS tokens
  FROM text_lines
)
SELECT line_id, CAST(generate_subscripts(tokens, 1) - 1 AS BIGINT) AS pos, unnest(tokens) AS token
FROM t
