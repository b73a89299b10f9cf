-- Outage episodes per access point: maximal runs of consecutive polls of its
-- controller in which it is present and offline (DuckDB dialect, over ap_walk).
WITH walk AS (SELECT DISTINCT * FROM ap_walk),
positions AS (
    SELECT poll_id, pos, max(controller) AS controller, max(polled_at) AS polled_at,
           max(CASE WHEN metric = 'name' THEN value END) AS ap_name,
           max(CASE WHEN metric = 'status' THEN value END) AS status
    FROM walk GROUP BY poll_id, pos
),
polls AS (
    SELECT controller, poll_id,
           row_number() OVER (PARTITION BY controller ORDER BY max(polled_at), poll_id) AS seq
    FROM walk GROUP BY controller, poll_id
),
down AS (
    SELECT controller, ap_name, poll_id, max(polled_at) AS polled_at
    FROM positions WHERE ap_name IS NOT NULL
    GROUP BY controller, ap_name, poll_id
    HAVING bool_or(coalesce(status = '2', false))
),
numbered AS (
    SELECT d.*, p.seq - row_number() OVER (PARTITION BY d.controller, d.ap_name ORDER BY p.seq) AS island
    FROM down d JOIN polls p USING (controller, poll_id)
)
SELECT controller, ap_name, min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS polls
FROM numbered GROUP BY controller, ap_name, island
