WITH sums AS (
    SELECT sale_day AS transaction_date, product_name AS category, sum(amount)::DOUBLE AS total_sales
    FROM {{valid_messages}}
    GROUP BY ALL
)
SELECT * FROM sums
UNION ALL
SELECT * FROM stored_category_totals ANTI JOIN sums USING (transaction_date, category)
