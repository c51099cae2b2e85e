-- The last countable row of each transaction.
SELECT * FROM {{countable_sales}}
QUALIFY seq = max(seq) OVER (PARTITION BY transaction_id)
