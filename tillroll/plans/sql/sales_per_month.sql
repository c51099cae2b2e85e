SELECT year(sale_day)::INTEGER AS year, month(sale_day)::INTEGER AS month, sum(amount)::DOUBLE AS total_sales
FROM {{countable_sales}}
GROUP BY ALL
