SELECT 'sales_per_category' AS target, transaction_date::VARCHAR || '|' || category AS row_key, total_sales
FROM stored_category_totals
UNION ALL
SELECT 'sales_per_day', transaction_date::VARCHAR, total_sales FROM stored_day_totals
UNION ALL
SELECT 'sales_per_month', printf('%04d-%02d', sales_year, sales_month), total_sales FROM stored_month_totals
