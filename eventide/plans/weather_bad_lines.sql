-- Weather lines that do not decode, with the reason.
WITH b AS (
  SELECT line_id, line,
         regexp_full_match(line, '[ \t\n\x0B\f\r]*') AS blank,
         string_split(regexp_replace(line, '\r$', ''), ',') AS parts
  FROM weather_lines
), f AS (
  SELECT line_id, line, blank, len(parts) AS nf,
         list_transform(parts, lambda p: regexp_replace(regexp_replace(p, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^"(.*)"$', '\1')) AS v
  FROM b
), d AS (
  SELECT line_id, line,
         CASE WHEN blank THEN 'blank'
              WHEN nf <> 7 THEN 'field_count'
              WHEN NOT (regexp_full_match(v[2], '[+-]?(\d+(\.\d*)?|\.\d+)')
                        AND regexp_full_match(v[3], '[+-]?(\d+(\.\d*)?|\.\d+)')
                        AND regexp_full_match(v[5], '[+-]?(\d+(\.\d*)?|\.\d+)')
                        AND regexp_full_match(v[6], '[+-]?(\d+(\.\d*)?|\.\d+)')
                        AND regexp_full_match(v[7], '[+-]?(\d+(\.\d*)?|\.\d+)')) THEN 'number'
         END AS reason,
         v
  FROM f
), r AS (
  SELECT line_id, v[1] AS loc_id, CAST(v[2] AS DOUBLE) AS lat, CAST(v[3] AS DOUBLE) AS lng, v[4] AS date,
         CAST(v[5] AS DOUBLE) AS low_temp, CAST(v[6] AS DOUBLE) AS high_temp, CAST(v[7] AS DOUBLE) AS precip
  FROM d WHERE reason IS NULL
)
SELECT line_id, line AS raw, reason FROM d WHERE reason IS NOT NULL
