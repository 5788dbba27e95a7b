-- Vocabulary size overall and per token-length band (exact counts).
WITH t AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
         END AS tokens
  FROM text_lines
), w AS (SELECT unnest(tokens) AS token FROM t)
SELECT 'all' AS band, count(*) AS occurrences, count(DISTINCT token) AS distinct_words FROM w
UNION ALL
SELECT CASE WHEN length(token) >= 8 THEN '8+' WHEN length(token) >= 4 THEN '4-7' ELSE '1-3' END AS band,
       count(*), count(DISTINCT token)
FROM w WHERE length(token) >= 1
GROUP BY 1
