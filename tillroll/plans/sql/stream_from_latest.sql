SELECT sale_day AS transaction_date, count(*) AS messages, sum(amount)::DOUBLE AS total_sales
FROM {{valid_messages}}
WHERE msg_time >= TIMESTAMP '2024-07-01'
GROUP BY ALL
