-- Row keys delivered more than once, with distinct versions and cell time range
-- (DuckDB dialect, over packed_sales).
WITH lines AS (
    SELECT row_key, cells, unnest(string_split(cells, chr(10))) AS line FROM packed_sales
),
stamps AS (
    SELECT row_key,
           CASE WHEN json_valid(line)
                 AND json_type(CASE WHEN json_valid(line) THEN line ELSE 'null' END::JSON) = 'OBJECT'
                THEN try_cast((CASE WHEN json_valid(line) THEN line ELSE '{}' END)::JSON ->> 'timestamp' AS BIGINT)
           END AS ts
    FROM lines
),
repeated AS (
    SELECT row_key, count(*) AS deliveries, count(DISTINCT cells) AS distinct_versions
    FROM packed_sales GROUP BY row_key HAVING count(*) >= 2
)
SELECT r.row_key, r.deliveries, r.distinct_versions,
       make_timestamp(min(s.ts) * 1000) AS first_ts, make_timestamp(max(s.ts) * 1000) AS last_ts
FROM repeated r JOIN stamps s USING (row_key)
GROUP BY r.row_key, r.deliveries, r.distinct_versions
