-- Per controller, poll and recipient: access points that went offline or came
-- back since the latest earlier poll that lists them (DuckDB dialect, over views
-- ap_walk, ap_sites and alert_recipients).
WITH positions AS (
    SELECT poll_id, pos, max(controller) AS controller, max(polled_at) AS polled_at,
           max(CASE WHEN metric = 'name' THEN value END) AS ap_name,
           max(CASE WHEN metric = 'status' THEN value END) AS status
    FROM ap_walk GROUP BY poll_id, pos
),
states AS (
    SELECT controller, ap_name, poll_id, max(polled_at) AS polled_at, bool_or(coalesce(status = '2', false)) AS offline
    FROM positions WHERE ap_name IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(lag(offline) OVER (PARTITION BY controller, ap_name ORDER BY polled_at, poll_id), false) AS was_offline
    FROM states
),
told AS (
    SELECT DISTINCT r.recipient, s.site, s.match_prefix
    FROM (SELECT recipient, bool_or(site IS NULL) AS all_sites FROM alert_recipients GROUP BY recipient) a
    JOIN alert_recipients r USING (recipient)
    JOIN ap_sites s ON a.all_sites OR s.site = r.site
)
SELECT c.controller, c.poll_id, t.recipient, max(c.polled_at) AS polled_at,
       coalesce(list_sort(list(DISTINCT c.ap_name) FILTER (WHERE c.offline)), []) AS went_offline,
       coalesce(list_sort(list(DISTINCT c.ap_name) FILTER (WHERE NOT c.offline)), []) AS came_back
FROM compared c JOIN told t ON starts_with(c.ap_name, t.match_prefix)
WHERE c.offline <> c.was_offline
GROUP BY c.controller, c.poll_id, t.recipient
