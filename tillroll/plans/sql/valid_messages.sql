-- The valid messages, numbered in order of arrival.
SELECT *, transaction_date::DATE AS sale_day, total_amount::DECIMAL(18, 2) AS amount,
       row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS seq
FROM {{checked_messages}}
WHERE reason IS NULL
