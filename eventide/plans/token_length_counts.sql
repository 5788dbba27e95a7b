-- Per token length (code points): occurrences and distinct tokens.
WITH t AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
         END AS tokens
  FROM text_lines
), w AS (SELECT unnest(tokens) AS token FROM t)
SELECT CAST(length(token) AS BIGINT) AS length, count(*) AS occurrences, count(DISTINCT token) AS distinct_tokens
FROM w GROUP BY length(token)
