-- Whitelist entries listed more than once (DuckDB dialect, over guest_whitelist).
WITH entries AS (
    SELECT line_no, trim(split_part(line, chr(9), 1), ' ' || chr(9) || chr(13)) AS mac FROM guest_whitelist
)
SELECT mac, count(*) AS occurrences, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM entries WHERE mac <> '' GROUP BY mac HAVING count(*) >= 2
