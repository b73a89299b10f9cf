-- Daily transactions, exact amount and distinct members from the packed export
-- (DuckDB dialect, over a view named packed_sales).  Used by the tests as an
-- independent statement of the flagship's rules.
WITH records AS (
    SELECT row_number() OVER () AS rid, row_key, cells FROM packed_sales
),
lines AS (
    SELECT rid, row_key, cells,
           unnest(string_split(cells, chr(10))) AS line,
           generate_subscripts(string_split(cells, chr(10)), 1) AS i
    FROM records
),
checked_lines AS (
    SELECT *,
           coalesce(json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line ELSE 'null' END::JSON) = 'OBJECT',
                    false) AS is_obj
    FROM lines
),
typed_lines AS (
    SELECT *, (CASE WHEN is_obj THEN line ELSE '{}' END)::JSON AS obj
    FROM checked_lines
),
per_record AS (
    SELECT rid, row_key, cells,
           sum(CASE WHEN is_obj THEN 0 ELSE 1 END) AS bad_lines,
           max(CASE WHEN is_obj THEN try_cast(obj ->> 'timestamp' AS BIGINT) END) AS ts,
           arg_max(CASE WHEN is_obj AND obj ->> 'family' = 'info'
                         AND obj ->> 'qualifier' = 'cdmselldate' THEN obj ->> 'value' END,
                   CASE WHEN is_obj AND obj ->> 'family' = 'info'
                         AND obj ->> 'qualifier' = 'cdmselldate' THEN i END) AS sell_date,
           arg_max(CASE WHEN is_obj AND obj ->> 'family' = 'info'
                         AND obj ->> 'qualifier' = 'cdmno' THEN obj ->> 'value' END,
                   CASE WHEN is_obj AND obj ->> 'family' = 'info'
                         AND obj ->> 'qualifier' = 'cdmno' THEN i END) AS member,
           arg_max(CASE WHEN is_obj AND obj ->> 'family' = 'info'
                         AND obj ->> 'qualifier' = 'cdmxfje' THEN obj ->> 'value' END,
                   CASE WHEN is_obj AND obj ->> 'family' = 'info'
                         AND obj ->> 'qualifier' = 'cdmxfje' THEN i END) AS amount_text
    FROM typed_lines
    GROUP BY rid, row_key, cells
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY ts DESC NULLS LAST, cells DESC) AS rn
        FROM per_record
    ) WHERE rn = 1
),
sales AS (
    SELECT coalesce(substr(sell_date, 1, 10), '0') AS sale_day,
           coalesce(member, '0') AS member_no,
           coalesce(CAST(trim(amount_text, ' ' || chr(9) || chr(13) || chr(10)) AS DECIMAL(38, 12)), 0) AS amount
    FROM chosen
    WHERE trim(cells, ' ' || chr(9) || chr(13) || chr(10)) <> ''
      AND bad_lines = 0
      AND (amount_text IS NULL
           OR regexp_full_match(trim(amount_text, ' ' || chr(9) || chr(13) || chr(10)), '-?[0-9]+(\.[0-9]+)?'))
)
SELECT sale_day,
       count(*) AS txn_count,
       CAST(sum(amount) AS DOUBLE) AS total_amount,
       count(DISTINCT member_no) AS member_count
FROM sales
GROUP BY sale_day
