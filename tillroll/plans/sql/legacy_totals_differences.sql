WITH sales AS {{countable_sales}},
legacy AS (
    SELECT transaction_date::VARCHAR || '|' || category AS row_key, total_sales AS legacy_sales
    FROM {{category_lifetime_sales}}
    UNION ALL
    SELECT transaction_date::VARCHAR, total_sales FROM {{day_last_instant_sales}}
    UNION ALL
    SELECT printf('%04d-%02d', year, month), total_sales FROM {{month_bucket_sales}}
)
SELECT *, (coalesce(legacy_sales, 0)::DECIMAL(18, 2) - total_sales::DECIMAL(18, 2))::DOUBLE AS difference
FROM {{listed_totals}} AS totals
LEFT JOIN legacy USING (row_key)
WHERE legacy_sales IS DISTINCT FROM total_sales
