-- Monthly sales of each store and of the company (DuckDB dialect, over the view
-- sales_cells_to_documents).
WITH sales AS (
    SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, fields['info:cdmxfmktid'] AS spend_store,
           fields['info:cdmno'] AS member_no, CAST(amount AS DECIMAL(28, 4)) AS amount, card_store
    FROM sales_cells_to_documents
),
measured AS (
    SELECT month, grouping(spend_store) = 1 AS is_total, spend_store, count(*) AS txn_count, CAST(sum(amount) AS DOUBLE) AS total_amount,
           coalesce(CAST(sum(amount) FILTER (WHERE card_store = '9998') AS DOUBLE), 0.0) AS online_amount,
           count(DISTINCT member_no) AS member_count
    FROM sales GROUP BY GROUPING SETS ((month, spend_store), (month))
)
SELECT m.*, p.total_amount AS previous_amount,
       CASE WHEN NOT m.is_total THEN CAST(rank() OVER (PARTITION BY m.month, m.is_total ORDER BY m.total_amount DESC) AS INTEGER) END AS amount_rank
FROM measured m LEFT JOIN measured p
  ON p.month = m.month - INTERVAL 1 MONTH AND p.is_total = m.is_total AND p.spend_store IS NOT DISTINCT FROM m.spend_store
