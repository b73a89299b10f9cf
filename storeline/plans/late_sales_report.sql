-- Usable sales whose newest cell was written more than a day after the sale
-- (DuckDB dialect, over packed_sales).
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
           count(*) AS n_lines,
           max(CASE WHEN is_obj THEN try_cast(obj ->> 'timestamp' AS BIGINT) END) AS ts,
           arg_max(CASE WHEN is_obj AND obj ->> 'family' = 'info' AND obj ->> 'qualifier' = 'cdmselldate'
                        THEN obj ->> 'value' END,
                   CASE WHEN is_obj AND obj ->> 'family' = 'info' AND obj ->> 'qualifier' = 'cdmselldate'
                        THEN i END) AS sell_date,
           arg_max(CASE WHEN is_obj AND obj ->> 'family' = 'info' AND obj ->> 'qualifier' = 'cdmno'
                        THEN obj ->> 'value' END,
                   CASE WHEN is_obj AND obj ->> 'family' = 'info' AND obj ->> 'qualifier' = 'cdmno'
                        THEN i END) AS member,
           arg_max(CASE WHEN is_obj AND obj ->> 'family' = 'info' AND obj ->> 'qualifier' = 'cdmxfje'
                        THEN obj ->> 'value' END,
                   CASE WHEN is_obj AND obj ->> 'family' = 'info' AND obj ->> 'qualifier' = 'cdmxfje'
                        THEN i END) AS amount_text,
           arg_max(CASE WHEN is_obj AND obj ->> 'family' = 'info' AND obj ->> 'qualifier' = 'cdmxfmktid'
                        THEN obj ->> 'value' END,
                   CASE WHEN is_obj AND obj ->> 'family' = 'info' AND obj ->> 'qualifier' = 'cdmxfmktid'
                        THEN i END) AS store,
           count(*) FILTER (WHERE is_obj AND obj ->> 'family' = 'info'
                                  AND obj ->> 'qualifier' IN ('cdmselldate', 'cdmno', 'cdmxfje', 'cdmxfmktid'))
             AS wanted_cells,
           count(DISTINCT CASE WHEN is_obj AND obj ->> 'family' = 'info'
                                    AND obj ->> 'qualifier' IN ('cdmselldate', 'cdmno', 'cdmxfje', 'cdmxfmktid')
                               THEN obj ->> 'qualifier' END) AS wanted_kinds,
           max(CASE WHEN i = 11 THEN obj ->> 'value' END) AS v10,
           max(CASE WHEN i = 13 THEN obj ->> 'value' END) AS v12,
           max(CASE WHEN i = 20 THEN obj ->> 'value' END) AS v19,
           max(CASE WHEN i = 21 THEN obj ->> 'value' END) AS v20
    FROM typed_lines
    GROUP BY rid, row_key, cells
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY ts DESC NULLS LAST, cells DESC) AS rn
        FROM per_record
    ) WHERE rn = 1
),
classified AS (
    SELECT *,
           CASE WHEN trim(cells, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'empty_cells'
                WHEN bad_lines > 0 THEN 'bad_json'
                WHEN amount_text IS NOT NULL
                     AND NOT regexp_full_match(trim(amount_text, ' ' || chr(9) || chr(13) || chr(10)), '-?[0-9]+(\.[0-9]+)?') THEN 'bad_amount'
           END AS reason
    FROM chosen
)
,
timed AS (
    SELECT row_key, make_timestamp(ts * 1000) AS written_at,
           CASE WHEN regexp_full_match(sell_date,
                    '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.0')
                THEN try_strptime(sell_date, '%Y-%m-%d %H:%M:%S.0') END AS sold_at
    FROM classified WHERE reason IS NULL
)
SELECT row_key, sold_at, written_at,
       (epoch_us(written_at) - epoch_us(sold_at)) / 3600000000.0 AS delay_hours
FROM timed
WHERE sold_at IS NOT NULL AND (epoch_us(written_at) - epoch_us(sold_at)) / 3600000000.0 > 24
