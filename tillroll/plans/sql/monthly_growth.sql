WITH monthly AS (
    SELECT product_name AS category, date_trunc('month', sale_day) AS first_day, sum(amount)::DOUBLE AS total
    FROM {{countable_sales}}
    GROUP BY ALL
)
SELECT this.category, year(this.first_day)::INTEGER AS year, month(this.first_day)::INTEGER AS month,
       this.total AS total_sales, month_ago.total AS prior_month_sales, year_ago.total AS prior_year_sales,
       CASE WHEN month_ago.total > 0 THEN this.total / month_ago.total END AS month_ratio,
       CASE WHEN year_ago.total > 0 THEN this.total / year_ago.total END AS year_ratio
FROM monthly AS this
LEFT JOIN monthly AS month_ago
    ON month_ago.category = this.category AND month_ago.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_ago
    ON year_ago.category = this.category AND year_ago.first_day = this.first_day - INTERVAL 1 YEAR
