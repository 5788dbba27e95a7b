-- Tokens of each text line: cut at each ASCII white-space character,
-- trailing empty tokens dropped; '' gives [''] and an all-white-space line [].
SELECT line_id,
       CASE WHEN line = '' THEN ['']
            WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
       END AS tokens
FROM text_lines
