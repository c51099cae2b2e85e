WITH sales AS (
    SELECT product_name, transaction_date::DATE AS sale_day, coalesce(total_amount, 0)::DECIMAL(18, 2) AS amount
    FROM stored_transactions
    WHERE product_name IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT target, row_key,
       CASE WHEN stored.row_key IS NULL THEN 'missing' WHEN computed.row_key IS NULL THEN 'orphan'
            ELSE 'differs' END AS status,
       stored.total_sales AS stored_sales, computed.total_sales AS computed_sales,
       (coalesce(stored_sales, 0)::DECIMAL(18, 2) - coalesce(computed_sales, 0)::DECIMAL(18, 2))::DOUBLE AS difference
FROM {{listed_stored_totals}} AS stored
FULL JOIN {{listed_totals}} AS computed USING (target, row_key)
WHERE stored_sales IS NULL OR computed_sales IS NULL OR difference != 0
