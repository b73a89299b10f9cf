-- Member cards pivoted from the card table's cells (DuckDB dialect, over sale_cells).
WITH cells AS (
    SELECT DISTINCT row_key, family, qualifier, value, pos FROM sale_cells WHERE table_name = 'cardinfo'
),
latest AS (
    SELECT row_key, family || ':' || qualifier AS k, arg_max(value, pos) AS v
    FROM cells GROUP BY row_key, family, qualifier
),
cards AS (
    SELECT row_key,
           max(v) FILTER (WHERE k = 'base:cdmno') AS card_no,
           max(v) FILTER (WHERE k = 'base:cdmkkmktid') AS issue_store,
           max(v) FILTER (WHERE k = 'base:cdmopendate') AS opened_text,
           max(v) FILTER (WHERE k = 'base:cdmvipgrade') AS vip_grade,
           max(v) FILTER (WHERE k = 'ext:cdmremark') AS remark
    FROM latest GROUP BY row_key
)
SELECT row_key, card_no, issue_store,
       CASE WHEN regexp_full_match(opened_text,
                '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.0')
            THEN try_strptime(opened_text, '%Y-%m-%d %H:%M:%S.0') END AS opened_at,
       vip_grade, remark
FROM cards
