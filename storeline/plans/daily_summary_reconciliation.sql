-- The two daily sales summaries side by side (DuckDB dialect, over the views
-- daily_sales_stats and daily_rollup_refresh).
WITH stats AS (
    SELECT try_cast(CASE WHEN regexp_full_match(split_part(sale_day, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                         THEN split_part(sale_day, ' ', 1) END AS DATE) AS sale_date,
           sum(txn_count)::BIGINT AS txn, sum(total_amount) AS amount
    FROM daily_sales_stats GROUP BY 1
)
SELECT coalesce(s.sale_date, d.sale_date) AS sale_date, s.txn AS stats_txn, s.amount AS stats_amount,
       d.txn_count AS docs_txn, d.total_amount AS docs_amount,
       coalesce(s.txn, 0) - coalesce(d.txn_count, 0) AS txn_diff,
       coalesce(s.amount, 0) - coalesce(d.total_amount, 0) AS amount_diff
FROM stats s FULL JOIN daily_rollup_refresh d ON s.sale_date = d.sale_date
