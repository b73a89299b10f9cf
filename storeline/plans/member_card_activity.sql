-- Sales per member card, unused cards included (DuckDB dialect, over the views
-- member_card_table and sales_cells_to_documents).
WITH used AS (
    SELECT fields['info:cdmno'] AS card_no, count(*) AS txn_count,
           CAST(sum(CAST(amount AS DECIMAL(28, 4))) AS DOUBLE) AS total_amount,
           min(sold_at) AS first_sale_at, max(sold_at) AS last_sale_at
    FROM sales_cells_to_documents GROUP BY ALL
)
SELECT c.row_key, c.card_no, c.issue_store, c.vip_grade, c.opened_at, coalesce(u.txn_count, 0) AS txn_count,
       coalesce(u.total_amount, 0.0) AS total_amount, u.first_sale_at, u.last_sale_at
FROM member_card_table c LEFT JOIN used u ON u.card_no = c.card_no
