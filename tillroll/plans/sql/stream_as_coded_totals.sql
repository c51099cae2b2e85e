WITH messages AS {{valid_messages}},
instants AS (
    SELECT sale_day, sum(amount) AS amount, max(seq) AS seq
    FROM messages GROUP BY sale_day, strftime(transaction_date, '%H:%M:%S.%g')
)
SELECT 'sales_per_category' AS target, min_by(sale_day, seq)::VARCHAR || '|' || product_name AS row_key,
       sum(amount)::DOUBLE AS total_sales
FROM messages GROUP BY product_name
UNION ALL
SELECT 'sales_per_day', sale_day::VARCHAR, max_by(amount, seq)::DOUBLE FROM instants GROUP BY sale_day
UNION ALL
SELECT 'sales_per_month', left(min_by(sale_day, seq)::VARCHAR, 7), sum(amount)::DOUBLE
FROM messages GROUP BY year(sale_day) + month(sale_day)
