-- Log lines occurring more than once, byte for byte.
SELECT line, count(*) AS occurrences, min(line_id) AS first_line_id
FROM log_lines GROUP BY line HAVING count(*) >= 2
