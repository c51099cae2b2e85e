-- The category, day and month totals of a relation called sales.
SELECT 'sales_per_category' AS target, sale_day::VARCHAR || '|' || product_name AS row_key,
       sum(amount)::DOUBLE AS total_sales
FROM sales GROUP BY ALL
UNION ALL
SELECT 'sales_per_day', sale_day::VARCHAR, sum(amount)::DOUBLE FROM sales GROUP BY ALL
UNION ALL
SELECT 'sales_per_month', left(sale_day::VARCHAR, 7), sum(amount)::DOUBLE FROM sales GROUP BY ALL
