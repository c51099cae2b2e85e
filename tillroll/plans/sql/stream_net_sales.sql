SELECT sale_day AS transaction_date, count(*) AS transactions, sum(amount)::DOUBLE AS net_sales
FROM {{current_sales}}
GROUP BY ALL
