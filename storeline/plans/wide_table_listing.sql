-- Rows and distinct cells per table and column family (DuckDB dialect, over sale_cells).
WITH cells AS (SELECT DISTINCT table_name, family, row_key, pos FROM sale_cells)
SELECT table_name, family, count(DISTINCT row_key) AS row_count, count(*) AS cell_count
FROM cells GROUP BY table_name, family
