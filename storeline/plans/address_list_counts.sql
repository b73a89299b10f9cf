-- Devices per switch address list (DuckDB dialect, over ip_lines).
WITH addresses AS (
    SELECT list_name, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS ip FROM ip_lines
)
SELECT list_name, count(*) AS device_count, count(DISTINCT ip) AS distinct_addresses,
       count(*) - count(DISTINCT ip) AS repeated_lines
FROM addresses
WHERE ip <> ''
GROUP BY list_name
