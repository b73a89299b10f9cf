-- Per access point: polls seen, polls offline and offline time range
-- (DuckDB dialect, over ap_walk).
WITH walk AS (SELECT DISTINCT * FROM ap_walk),
positions AS (
    SELECT poll_id, pos, max(controller) AS controller, max(polled_at) AS polled_at,
           max(CASE WHEN metric = 'name' THEN value END) AS ap_name,
           max(CASE WHEN metric = 'status' THEN value END) AS status
    FROM walk GROUP BY poll_id, pos
),
per_poll AS (
    SELECT controller, ap_name, poll_id, max(polled_at) AS polled_at,
           bool_or(coalesce(status = '2', false)) AS offline
    FROM positions WHERE ap_name IS NOT NULL
    GROUP BY controller, ap_name, poll_id
)
SELECT controller, ap_name, count(*) AS polls_seen, count(*) FILTER (WHERE offline) AS polls_offline,
       (count(*) FILTER (WHERE offline))::DOUBLE / count(*) AS offline_share,
       min(polled_at) FILTER (WHERE offline) AS first_offline_at,
       max(polled_at) FILTER (WHERE offline) AS last_offline_at
FROM per_poll GROUP BY controller, ap_name
