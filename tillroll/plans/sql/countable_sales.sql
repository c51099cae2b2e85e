-- The feed rows that count as sales, with their day and their amount as an exact decimal.
SELECT *, transaction_date::DATE AS sale_day, total_amount::DECIMAL(18, 2) AS amount
FROM txn_feed
WHERE transaction_id IS NOT NULL AND product_name IS NOT NULL AND transaction_date IS NOT NULL
