-- Per listed switch address: lists, captures and the latest capture's lines
-- (DuckDB dialect, over ip_lines and switch_transcripts).
WITH addresses AS (
    SELECT trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS ip, list_name FROM ip_lines
),
listed AS (
    SELECT ip, list_sort(list(DISTINCT list_name)) AS list_names FROM addresses WHERE ip <> '' GROUP BY ip
),
pieces AS (
    SELECT ip, capture_id, captured_at,
           string_split(regexp_replace(transcript, '^b+|b+$', '', 'g'), chr(13) || chr(10)) AS p
    FROM switch_transcripts
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY captured_at DESC, capture_id DESC) AS rn,
           count(*) OVER (PARTITION BY ip) AS captures
    FROM pieces
)
SELECT l.ip, l.list_names, coalesce(r.captures, 0) AS captures, r.captured_at AS latest_captured_at,
       CASE WHEN len(r.p) >= 3 THEN r.p[3] END AS third_line,
       CASE WHEN len(r.p) >= 4 THEN r.p[4] END AS fourth_line
FROM listed l LEFT JOIN ranked r ON r.ip = l.ip AND r.rn = 1
