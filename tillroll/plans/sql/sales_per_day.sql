SELECT sale_day AS transaction_date, sum(amount)::DOUBLE AS total_sales
FROM {{countable_sales}}
GROUP BY ALL
