-- Per poll and site: online and offline access points and the offline list in
-- walk order (DuckDB dialect, over views ap_walk and ap_sites).
WITH walk AS (
    SELECT DISTINCT * FROM ap_walk
),
positions AS (
    SELECT poll_id, pos,
           max(CASE WHEN metric = 'name' THEN value END) AS ap_name,
           max(CASE WHEN metric = 'status' THEN value END) AS status
    FROM walk GROUP BY poll_id, pos
),
polls AS (
    SELECT poll_id, max(polled_at) AS polled_at FROM walk GROUP BY poll_id
),
members AS (
    SELECT p.poll_id, s.site, p.pos, p.ap_name, s.strip_text,
           coalesce(p.status = '2', false) AS offline
    FROM positions p JOIN ap_sites s ON starts_with(p.ap_name, s.match_prefix)
    WHERE p.ap_name IS NOT NULL
),
counted AS (
    SELECT poll_id, site, count(*) AS aps, count(*) FILTER (WHERE offline) AS down,
           string_agg(replace(ap_name, strip_text, ''), ',' ORDER BY pos) FILTER (WHERE offline) AS down_list
    FROM members GROUP BY poll_id, site
)
SELECT p.poll_id, p.polled_at, s.site,
       coalesce(c.aps - c.down, 0) AS online,
       coalesce(c.down, 0) AS offline,
       coalesce(c.down_list, '') AS offline_aps
FROM polls p CROSS JOIN ap_sites s
LEFT JOIN counted c ON c.poll_id = p.poll_id AND c.site = s.site
