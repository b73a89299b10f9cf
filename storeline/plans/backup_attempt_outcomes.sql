-- One row per backup attempt of an enabled host with both step results
-- (DuckDB dialect, over host_lines and backup_attempts).
WITH tokens AS (
    SELECT line_no, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM host_lines
),
enabled AS (
    SELECT line_no, t[1] AS host, t[2] AS ip,
           coalesce(regexp_matches(t[2], '^[0-9]{1,3}(\.[0-9]{1,3}){3}'), false) AS ip_ok
    FROM tokens WHERE len(t) > 0 AND t[3] = 'Y'
),
attempts AS (
    SELECT DISTINCT ON (run_id, line_no) * FROM backup_attempts
),
stepped AS (
    SELECT a.run_id, a.line_no, a.run_at, e.host, e.ip, e.ip_ok,
           CASE WHEN e.ip_ok THEN coalesce(list_contains(string_split(a.ping_output, ' '), '0%'), false) END
             AS reachable,
           a.session_ok
    FROM attempts a JOIN enabled e USING (line_no)
)
SELECT *,
       CASE WHEN NOT ip_ok THEN 'check_failed'
            WHEN NOT reachable THEN 'unreachable'
            WHEN session_ok THEN 'succeeded'
            WHEN NOT session_ok THEN 'session_failed'
            ELSE 'unknown' END AS outcome
FROM stepped
