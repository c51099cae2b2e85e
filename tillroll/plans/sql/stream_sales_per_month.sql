WITH sums AS (
    SELECT year(sale_day)::INTEGER AS year, month(sale_day)::INTEGER AS month, sum(amount)::DOUBLE AS total_sales
    FROM {{valid_messages}}
    GROUP BY ALL
)
SELECT * FROM sums
UNION ALL
SELECT * FROM stored_month_totals ANTI JOIN sums ON sales_year = sums.year AND sales_month = sums.month
