-- Backup record per enabled host line (DuckDB dialect, over host_lines and backup_attempts).
WITH tokens AS (
    SELECT line_no, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM host_lines
),
enabled AS (
    SELECT line_no, t[1] AS host, t[2] AS ip,
           coalesce(regexp_matches(t[2], '^[0-9]{1,3}(\.[0-9]{1,3}){3}'), false) AS ip_ok
    FROM tokens WHERE len(t) > 0 AND t[3] = 'Y'
),
tried AS (
    SELECT a.line_no, a.run_id, a.run_at, a.session_ok,
           NOT (e.ip_ok AND coalesce(list_contains(string_split(a.ping_output, ' '), '0%'), false)) AS check_failed
    FROM backup_attempts a JOIN enabled e USING (line_no)
)
SELECT e.line_no, e.host, e.ip,
       count(DISTINCT t.run_id) AS runs_attempted,
       count(DISTINCT t.run_id) FILTER (WHERE t.session_ok) AS runs_succeeded,
       count(DISTINCT t.run_id) FILTER (WHERE t.check_failed) AS runs_check_failed,
       max(t.run_at) FILTER (WHERE t.session_ok) AS last_success_at
FROM enabled e LEFT JOIN tried t USING (line_no)
GROUP BY e.line_no, e.host, e.ip
