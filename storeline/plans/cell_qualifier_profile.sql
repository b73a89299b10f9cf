-- Qualifier profile of the cell dump (DuckDB dialect, over sale_cells).
WITH cells AS (SELECT DISTINCT table_name, family, qualifier, row_key, pos, value FROM sale_cells),
per_row AS (
    SELECT table_name, family, qualifier, row_key, count(*) AS n,
           count(*) FILTER (WHERE value = '') AS empty
    FROM cells GROUP BY table_name, family, qualifier, row_key
)
SELECT table_name, family, qualifier, count(*) AS row_count, sum(n)::BIGINT AS cell_count,
       sum(empty)::BIGINT AS empty_values, count(*) FILTER (WHERE n >= 2) AS repeated_rows
FROM per_row GROUP BY table_name, family, qualifier
