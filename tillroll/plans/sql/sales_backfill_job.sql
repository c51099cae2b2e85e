WITH stored AS (
    SELECT target, row_key, total_sales AS amount FROM {{listed_stored_totals}}
    UNION ALL SELECT 'transactions', transaction_id, total_amount FROM stored_transactions
    UNION ALL SELECT 'index', doc_id, NULL FROM index_docs
)
SELECT target,
       CASE WHEN stored.row_key IS NULL THEN 'inserted' WHEN loaded.row_key IS NULL THEN 'kept'
            ELSE 'replaced' END AS outcome,
       count(*) AS row_count,
       (sum(coalesce(loaded.amount, stored.amount, 0)::DECIMAL(18, 2)) FILTER (target != 'index'))::DOUBLE AS amount
FROM stored
FULL JOIN {{sales_stream_job}} AS loaded USING (target, row_key)
GROUP BY 1, 2
