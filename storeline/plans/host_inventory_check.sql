-- Host list lines split on runs of white space (DuckDB dialect, over host_lines).
WITH tokens AS (
    SELECT line_no, list_name, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM host_lines
)
SELECT line_no, list_name, t[1] AS host, t[2] AS ip, t[3] AS flag,
       coalesce(t[3] = 'Y', false) AS enabled,
       coalesce(regexp_matches(t[2], '^[0-9]{1,3}(\.[0-9]{1,3}){3}'), false) AS ip_ok
FROM tokens
WHERE len(t) > 0
