-- Lines 2 and 3 (0-based) of each switch transcript after stripping the letter
-- b from both ends (DuckDB dialect, over switch_transcripts).
WITH pieces AS (
    SELECT capture_id, ip, captured_at,
           string_split(regexp_replace(transcript, '^b+|b+$', '', 'g'), chr(13) || chr(10)) AS p
    FROM switch_transcripts
)
SELECT capture_id, ip, captured_at,
       CASE WHEN len(p) >= 3 THEN p[3] END AS third_line,
       CASE WHEN len(p) >= 4 THEN p[4] END AS fourth_line
FROM pieces
