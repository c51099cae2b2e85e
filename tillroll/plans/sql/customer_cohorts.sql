WITH purchases AS (
    SELECT *, date_trunc('month', min(sale_day) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {{current_sales}}
    WHERE customer_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_day)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size, customers / cohort_size AS retention,
       sum(amount)::DOUBLE AS total_sales
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
