WITH counted AS (
    SELECT msg_partition, msg_offset, transaction_id, product_name, total_amount, transaction_date
    FROM (FROM {{ingest_messages}} UNION ALL BY NAME FROM {{recover_rejects}})
), sales AS (
    SELECT *, transaction_date::DATE AS sale_day, total_amount::DECIMAL(18, 2) AS amount,
           row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS seq
    FROM counted
    JOIN (SELECT DISTINCT msg_partition, msg_offset, msg_time FROM txn_messages) USING (msg_partition, msg_offset)
)
FROM {{stored_amounts}}
