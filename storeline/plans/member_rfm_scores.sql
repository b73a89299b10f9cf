-- Scores from 1 to 5 per member card for recency, frequency and amount (DuckDB
-- dialect, over the view sales_project).
WITH dated AS (
    SELECT member_no, amount,
           try_cast(CASE WHEN regexp_full_match(split_part(sale_day, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                         THEN split_part(sale_day, ' ', 1) END AS DATE) AS sale_date
    FROM sales_project WHERE member_no <> '0'
),
members AS (
    SELECT member_no, CAST((SELECT max(sale_date) FROM dated) - max(sale_date) AS INTEGER) AS recency_days,
           count(*) AS frequency, CAST(sum(CAST(amount AS DECIMAL(28, 4))) AS DOUBLE) AS monetary
    FROM dated WHERE sale_date IS NOT NULL GROUP BY member_no
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM members
