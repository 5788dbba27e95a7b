-- Occurrences of every token, with its 'word,count' line.
WITH t AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
         END AS tokens
  FROM text_lines
), w AS (SELECT unnest(tokens) AS word FROM t)
SELECT word, count(*) AS count, word || ',' || CAST(count(*) AS VARCHAR) AS line
FROM w GROUP BY word
