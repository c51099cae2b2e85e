WITH incoming AS (
    SELECT * EXCLUDE (seq, sale_day, amount) FROM {{storable_sales}}
    QUALIFY seq = max(seq) OVER (PARTITION BY transaction_id)
), equal_rows AS (
    SELECT * FROM incoming INTERSECT SELECT * FROM stored_transactions
)
SELECT *, CASE WHEN transaction_id IN (SELECT transaction_id FROM equal_rows) THEN 'unchanged'
               WHEN transaction_id IN (SELECT transaction_id FROM stored_transactions) THEN 'changed'
               ELSE 'inserted' END AS outcome
FROM incoming
UNION ALL
SELECT *, 'kept' FROM stored_transactions ANTI JOIN incoming USING (transaction_id)
