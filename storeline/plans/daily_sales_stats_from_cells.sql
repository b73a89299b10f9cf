-- The daily statistics from the cell dump (DuckDB dialect, over sale_cells).
WITH cells AS (
    SELECT DISTINCT row_key, qualifier, value, pos FROM sale_cells
    WHERE table_name = 'sellday' AND family = 'info'
),
latest AS (
    SELECT row_key, qualifier, arg_max(value, pos) AS v FROM cells GROUP BY row_key, qualifier
),
rows_ AS (
    SELECT row_key,
           max(v) FILTER (WHERE qualifier = 'cdmselldate') AS sell_date,
           max(v) FILTER (WHERE qualifier = 'cdmno') AS member,
           max(v) FILTER (WHERE qualifier = 'cdmxfje') AS amount_text,
           bool_or(qualifier = 'cdmxfje') AS has_amount
    FROM latest GROUP BY row_key
),
sales AS (
    SELECT coalesce(substr(sell_date, 1, 10), '0') AS sale_day, coalesce(member, '0') AS member_no,
           coalesce(CAST(trim(amount_text, ' ' || chr(9) || chr(13) || chr(10)) AS DECIMAL(38, 12)), 0) AS amount
    FROM rows_
    WHERE NOT has_amount
       OR regexp_full_match(trim(amount_text, ' ' || chr(9) || chr(13) || chr(10)), '-?[0-9]+(\.[0-9]+)?')
)
SELECT sale_day, count(*) AS txn_count, CAST(sum(amount) AS DOUBLE) AS total_amount,
       count(DISTINCT member_no) AS member_count
FROM sales GROUP BY sale_day
