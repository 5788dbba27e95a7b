-- The 100 most frequent tokens; ties broken by token in code-point order.
WITH t AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
         END AS tokens
  FROM text_lines
), w AS (SELECT unnest(tokens) AS word FROM t),
c AS (SELECT word, count(*) AS count FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS BIGINT) AS rank, word, count
FROM c
QUALIFY rank <= 100
