-- The last valid message of each transaction.
SELECT * FROM {{valid_messages}}
QUALIFY seq = max(seq) OVER (PARTITION BY transaction_id)
