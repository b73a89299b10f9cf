-- Members by month of first sale, and those active in each month since (DuckDB
-- dialect, over the view sales_project).
WITH months AS (
    SELECT DISTINCT member_no,
           date_trunc('month', try_cast(CASE WHEN regexp_full_match(split_part(sale_day, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                             THEN split_part(sale_day, ' ', 1) END AS DATE)) AS month
    FROM sales_project WHERE member_no <> '0'
),
cohorts AS (SELECT member_no, min(month) AS cohort_month FROM months GROUP BY member_no),
sizes AS (SELECT cohort_month, count(*) AS cohort_members FROM cohorts GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS active_members, cohort_members, count(*) / cohort_members AS retention
FROM months JOIN cohorts USING (member_no) JOIN sizes USING (cohort_month)
WHERE month IS NOT NULL
GROUP BY cohort_month, month, cohort_members
