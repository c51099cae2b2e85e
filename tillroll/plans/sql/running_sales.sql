SELECT seq, product_name AS category, sale_day AS transaction_date,
       (sum(amount) OVER (PARTITION BY product_name ORDER BY seq))::DOUBLE AS category_running,
       (sum(amount) OVER (PARTITION BY sale_day ORDER BY seq))::DOUBLE AS day_running,
       (sum(amount) OVER (PARTITION BY year(sale_day), month(sale_day) ORDER BY seq))::DOUBLE AS month_running
FROM {{countable_sales}}
