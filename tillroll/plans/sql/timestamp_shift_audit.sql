SELECT seq, transaction_id, transaction_date,
       strftime(transaction_date, '%Y-%m-%d %H:%M:%S')::TIMESTAMP
           + to_milliseconds(microsecond(transaction_date) % 1000000) AS shifted_time,
       total_amount, month(shifted_time) != month(sale_day) AS changes_month
FROM {{countable_sales}}
WHERE shifted_time::DATE != sale_day
