SELECT min_by(sale_day, seq) AS transaction_date, product_name AS category, sum(amount)::DOUBLE AS total_sales
FROM {{countable_sales}}
GROUP BY product_name
