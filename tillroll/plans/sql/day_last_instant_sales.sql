SELECT sale_day AS transaction_date, max_by(amount, seq)::DOUBLE AS total_sales
FROM (
    SELECT sale_day, sum(amount) AS amount, max(seq) AS seq
    FROM {{countable_sales}}
    GROUP BY sale_day, strftime(transaction_date, '%H:%M:%S.%g')
)
GROUP BY sale_day
