-- Per poll: names, statuses, names without status, names matching no site and
-- repeated rows (DuckDB dialect, over ap_walk and ap_sites).
WITH walk AS (SELECT DISTINCT * FROM ap_walk),
positions AS (
    SELECT poll_id, pos,
           max(CASE WHEN metric = 'name' THEN value END) AS ap_name,
           max(CASE WHEN metric = 'status' THEN value END) AS status
    FROM walk GROUP BY poll_id, pos
),
flags AS (
    SELECT p.*, NOT EXISTS (SELECT 1 FROM ap_sites s WHERE starts_with(p.ap_name, s.match_prefix)) AS unmatched
    FROM positions p
),
raw AS (
    SELECT poll_id, max(controller) AS controller, max(polled_at) AS polled_at, count(*) AS raw_rows
    FROM ap_walk GROUP BY poll_id
)
SELECT r.poll_id, r.controller, r.polled_at,
       count(f.ap_name) AS names, count(f.status) AS statuses,
       count(*) FILTER (WHERE f.ap_name IS NOT NULL AND f.status IS NULL) AS missing_statuses,
       count(*) FILTER (WHERE f.ap_name IS NOT NULL AND f.unmatched) AS unmatched_names,
       r.raw_rows - (SELECT count(*) FROM walk w WHERE w.poll_id = r.poll_id) AS repeated_rows
FROM raw r JOIN flags f USING (poll_id)
GROUP BY r.poll_id, r.controller, r.polled_at, r.raw_rows
