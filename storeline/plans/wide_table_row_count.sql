-- Distinct row keys, export records and non-empty cell lines of the packed
-- export (DuckDB dialect, over packed_sales).
SELECT count(DISTINCT row_key) AS row_count, count(*) AS export_records,
       coalesce(sum(len(list_filter(string_split(cells, chr(10)), lambda l: length(l) > 0))), 0)::BIGINT AS cell_lines
FROM packed_sales
