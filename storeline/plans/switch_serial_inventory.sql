-- Every switch serial number with its latest place and its sightings (DuckDB
-- dialect, over the view switch_transcripts).
WITH lines AS (
    SELECT capture_id, ip, captured_at, unnest(parts) AS text, generate_subscripts(parts, 1) AS n
    FROM (SELECT *, string_split(transcript, chr(13) || chr(10)) AS parts FROM switch_transcripts)
),
marked AS (
    SELECT *, regexp_full_match(trim(text, ' ' || chr(9)), 'Slot [0-9]+:') AS is_slot FROM lines
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE is_slot) OVER (PARTITION BY capture_id ORDER BY n) AS unit,
           trim(split_part(text, ':', 1), ' ' || chr(9)) AS label,
           trim(substr(text, strpos(text, ':') + 1), ' ' || chr(9)) AS value
    FROM marked
),
units AS (
    SELECT capture_id, ip, captured_at, unit,
           max(CASE WHEN is_slot THEN regexp_extract(text, '[0-9]+') END) AS slot,
           arg_min(value, n) FILTER (WHERE label = 'DEVICE_SERIAL_NUMBER' AND value <> '' AND contains(text, ':')) AS serial,
           arg_min(value, n) FILTER (WHERE label = 'DEVICE_NAME' AND value <> '' AND contains(text, ':')) AS model
    FROM numbered GROUP BY capture_id, ip, captured_at, unit
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY serial ORDER BY captured_at DESC, capture_id DESC, unit) AS nth
    FROM units WHERE serial IS NOT NULL
)
SELECT serial, max(CASE WHEN nth = 1 THEN ip END) AS ip, max(CASE WHEN nth = 1 THEN slot END) AS slot,
       max(CASE WHEN nth = 1 THEN model END) AS model, min(captured_at) AS first_seen_at, max(captured_at) AS last_seen_at,
       count(DISTINCT capture_id) AS captures, count(DISTINCT ip) AS addresses
FROM latest GROUP BY serial
