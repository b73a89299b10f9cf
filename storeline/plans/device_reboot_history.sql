-- Reboots visible in the controller payloads: a device started after it was
-- last seen (DuckDB dialect, over device_payloads).
WITH parsed AS (
    SELECT payload_id, fetched_at, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc
    FROM device_payloads
),
listed AS (
    SELECT payload_id, fetched_at, d.value AS device, d.key::BIGINT AS device_pos
    FROM parsed, json_each(doc, '$.data') AS d
    WHERE json_type(doc, '$.data') = 'ARRAY'
),
seen AS (
    SELECT *, device ->> 'mac' AS mac, (device ->> 'uptime')::BIGINT AS uptime
    FROM listed
    WHERE device ->> 'mac' IS NOT NULL AND json_type(device, '$.uptime') IN ('UBIGINT', 'BIGINT')
          AND (device ->> 'uptime')::BIGINT >= 0
    QUALIFY row_number() OVER (PARTITION BY payload_id, device ->> 'mac' ORDER BY device_pos) = 1
),
ordered AS (
    SELECT *, fetched_at - to_seconds(uptime) AS started,
           lag(fetched_at) OVER (PARTITION BY mac ORDER BY fetched_at, payload_id) AS seen_before
    FROM seen
)
SELECT mac, started AS rebooted_at, seen_before, fetched_at AS seen_after,
       device ->> 'name' AS name, device ->> 'type' AS type
FROM ordered
WHERE started > seen_before
