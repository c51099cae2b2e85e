WITH sums AS (
    SELECT sale_day AS transaction_date, sum(amount)::DOUBLE AS total_sales FROM {{valid_messages}} GROUP BY ALL
)
SELECT * FROM sums
UNION ALL
SELECT * FROM stored_day_totals ANTI JOIN sums USING (transaction_date)
