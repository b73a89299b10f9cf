-- Per whitelisted guest MAC: runs granted and minutes granted (DuckDB
-- dialect, over guest_whitelist and auth_responses).
WITH entries AS (
    SELECT line_no, trim(split_part(line, chr(9), 1), ' ' || chr(9) || chr(13)) AS mac
    FROM guest_whitelist
),
runs AS (
    SELECT DISTINCT run_id FROM auth_responses
),
responses AS (
    SELECT run_id, line_no, max(responded_at) AS responded_at,
           arg_max(http_status, responded_at) AS http_status
    FROM auth_responses GROUP BY run_id, line_no
),
report AS (
SELECT r.run_id, e.line_no, e.mac, p.responded_at, p.http_status,
       CASE WHEN p.http_status IS NULL THEN 'no_response'
            WHEN p.http_status = 200 THEN 'granted' ELSE 'failed' END AS outcome,
       CASE WHEN p.http_status = 200 THEN 1440 END AS minutes
FROM entries e CROSS JOIN runs r
LEFT JOIN responses p ON p.run_id = r.run_id AND p.line_no = e.line_no
WHERE e.mac <> ''
)
SELECT mac, count(DISTINCT line_no) AS lines,
       count(DISTINCT run_id) FILTER (WHERE outcome = 'granted') AS runs_granted,
       coalesce(sum(minutes) FILTER (WHERE outcome = 'granted'), 0)::BIGINT AS minutes_granted,
       max(responded_at) FILTER (WHERE outcome = 'granted') AS last_granted_at
FROM report GROUP BY mac
