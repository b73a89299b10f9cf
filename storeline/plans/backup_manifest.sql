-- Archive names of the backups taken per run (DuckDB dialect, over host_lines
-- and backup_attempts); no address uses the loopback source by default.
WITH tokens AS (
    SELECT line_no, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM host_lines
),
enabled AS (
    SELECT line_no, t[1] AS host, t[2] AS ip FROM tokens WHERE len(t) > 0 AND t[3] = 'Y'
),
attempts AS (SELECT DISTINCT ON (run_id, line_no) * FROM backup_attempts)
SELECT a.run_id, a.line_no, e.host, e.ip,
       e.host || '_' || strftime(a.run_at, '%Y%m%d') || '.cfg' AS archive_name, false AS use_loopback
FROM attempts a JOIN enabled e USING (line_no)
WHERE a.session_ok
