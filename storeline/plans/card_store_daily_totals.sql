-- Documents and exact amount per calendar day and card-issuing store
-- (DuckDB dialect, over sale_cells).
WITH cells AS (
    SELECT DISTINCT row_key, qualifier, value, pos
    FROM sale_cells
    WHERE table_name = 'sellday' AND family = 'info'
),
latest AS (
    SELECT row_key, 'info:' || qualifier AS k, arg_max(value, pos) AS v
    FROM cells GROUP BY row_key, qualifier
),
docs AS (
    SELECT row_key,
           map_from_entries(list(struct_pack(k := k, v := v))) AS fields,
           max(v) FILTER (WHERE k = 'info:cdmxfje') AS amount_text,
           max(v) FILTER (WHERE k = 'info:cdmselldate') AS time_text,
           max(v) FILTER (WHERE k = 'info:cdmkkmktid') AS card_store
    FROM latest GROUP BY row_key
),
typed AS (
    SELECT row_key, fields, card_store,
           CASE WHEN regexp_full_match(time_text,
                    '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.0')
                THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S.0') END AS sold_at,
           CASE WHEN regexp_full_match(trim(amount_text, ' ' || chr(9) || chr(13) || chr(10)),
                                       '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(amount_text, ' ' || chr(9) || chr(13) || chr(10)) AS DECIMAL(38, 12)) END AS amount
    FROM docs
),
documents AS (
    SELECT * FROM typed WHERE sold_at IS NOT NULL AND amount IS NOT NULL
)
SELECT year(sold_at)::INT AS year, month(sold_at)::INT AS month, day(sold_at)::INT AS day, card_store,
       count(*) AS txn_count, CAST(sum(amount) AS DOUBLE) AS total_amount
FROM documents GROUP BY ALL
