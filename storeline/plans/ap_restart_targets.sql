-- MAC of each device's first radio entry (DuckDB dialect, over device_payloads).
WITH parsed AS (
    SELECT payload_id, fetched_at, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc
    FROM device_payloads
),
devices AS (
    SELECT payload_id, fetched_at, doc,
           unnest(range(json_array_length(doc, '$.data')::BIGINT)) AS device_pos
    FROM parsed
    WHERE doc IS NOT NULL AND json_type(doc, '$.data') = 'ARRAY'
),
scanned AS (
SELECT payload_id, device_pos::INT AS device_pos, fetched_at,
       json_extract_string(doc, '$.data[' || device_pos || '].mac') AS mac,
       json_extract_string(doc, '$.data[' || device_pos || '].name') AS name,
       json_extract_string(doc, '$.data[' || device_pos || '].type') AS type,
       CASE WHEN json_type(doc, '$.data[' || device_pos || '].vap_table') = 'ARRAY'
            THEN json_array_length(doc, '$.data[' || device_pos || '].vap_table')::INT END AS radio_count,
       json_extract_string(doc, '$.data[' || device_pos || '].vap_table[0].ap_mac') AS first_ap_mac
FROM devices
)
SELECT payload_id, device_pos, first_ap_mac AS ap_mac FROM scanned WHERE first_ap_mac IS NOT NULL
