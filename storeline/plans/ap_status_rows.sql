-- Every access point in every poll with its status, offline flag and sites
-- (DuckDB dialect, over ap_walk and ap_sites).
WITH walk AS (SELECT DISTINCT * FROM ap_walk),
positions AS (
    SELECT poll_id, pos, max(controller) AS controller, max(polled_at) AS polled_at,
           max(CASE WHEN metric = 'name' THEN value END) AS ap_name,
           max(CASE WHEN metric = 'status' THEN value END) AS status
    FROM walk GROUP BY poll_id, pos
)
SELECT p.poll_id, p.pos, p.controller, p.polled_at, p.ap_name, p.status,
       coalesce(p.status = '2', false) AS offline,
       coalesce((SELECT list(s.site ORDER BY s.site_order) FROM ap_sites s
                 WHERE starts_with(p.ap_name, s.match_prefix)), []) AS sites
FROM positions p
WHERE p.ap_name IS NOT NULL
