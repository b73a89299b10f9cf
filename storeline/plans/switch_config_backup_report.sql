-- Nightly backup summary per run (DuckDB dialect, over views host_lines and
-- backup_attempts): failed check entries and session entries of enabled
-- hosts, in inventory order.
WITH tokens AS (
    SELECT line_no, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM host_lines
),
enabled AS (
    SELECT line_no, t[1] AS host, t[2] AS ip
    FROM tokens WHERE len(t) > 0 AND t[3] = 'Y'
),
attempts AS (
    SELECT DISTINCT ON (run_id, line_no) * FROM backup_attempts
),
tried AS (
    SELECT a.run_id, a.line_no, e.host, a.session_ok,
           coalesce(regexp_matches(e.ip, '^[0-9]{1,3}(\.[0-9]{1,3}){3}'), false)
             AND coalesce(list_contains(string_split(a.ping_output, ' '), '0%'), false) AS check_ok
    FROM attempts a JOIN enabled e USING (line_no)
),
entries AS (
    SELECT run_id, line_no, 0 AS step, 'failed' AS result, host FROM tried WHERE NOT check_ok
    UNION ALL
    SELECT run_id, line_no, 1 AS step,
           CASE WHEN session_ok THEN 'succeeded' ELSE 'failed' END AS result, host
    FROM tried WHERE session_ok IS NOT NULL
),
runs AS (
    SELECT run_id, max(run_at) AS run_at FROM backup_attempts GROUP BY run_id
)
SELECT r.run_id, r.run_at,
       coalesce(string_agg(e.host, ',' ORDER BY e.line_no, e.step) FILTER (WHERE e.result = 'succeeded'), '')
         AS succeeded,
       coalesce(string_agg(e.host, ',' ORDER BY e.line_no, e.step) FILTER (WHERE e.result = 'failed'), '')
         AS failed,
       count(e.host) FILTER (WHERE e.result = 'succeeded') AS n_succeeded,
       count(e.host) FILTER (WHERE e.result = 'failed') AS n_failed
FROM runs r LEFT JOIN entries e USING (run_id)
GROUP BY r.run_id, r.run_at
