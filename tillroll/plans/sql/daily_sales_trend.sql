SELECT category, sale_day AS transaction_date, amount::DOUBLE AS total_sales,
       (sum(amount) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS sales_7d,
       (sum(amount) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE AS sales_28d,
       (sum(amount) OVER (PARTITION BY category, last_day(sale_day) ORDER BY sale_day))::DOUBLE AS month_to_date
FROM (SELECT product_name AS category, sale_day, sum(amount) AS amount FROM {{countable_sales}} GROUP BY ALL)
WINDOW by_day AS (PARTITION BY category ORDER BY sale_day)
