SELECT year(min_by(sale_day, seq))::INTEGER AS year, month(min_by(sale_day, seq))::INTEGER AS month,
       sum(amount)::DOUBLE AS total_sales
FROM {{countable_sales}}
GROUP BY year(sale_day) + month(sale_day)
