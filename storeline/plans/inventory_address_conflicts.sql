-- Addresses given on two or more host lines (DuckDB dialect, over host_lines).
WITH tokens AS (
    SELECT line_no, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM host_lines
)
SELECT t[2] AS ip, count(*) AS lines, list_sort(list(DISTINCT t[1])) AS hosts,
       count(*) FILTER (WHERE t[3] = 'Y') AS enabled_lines
FROM tokens WHERE len(t) >= 2
GROUP BY t[2] HAVING count(*) >= 2
