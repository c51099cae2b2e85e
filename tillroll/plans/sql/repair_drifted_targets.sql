WITH totals AS (
    SELECT target, row_key, status, if(status IS NULL, total_sales, computed_sales) AS total_sales, NULL AS doc
    FROM {{listed_stored_totals}} AS stored
    FULL JOIN {{reconcile_stored_totals}} AS faults USING (target, row_key)
), documents AS (
    SELECT 'index', coalesce(doc_id, faults.transaction_id), status, NULL, if(status IS NULL, index_docs.doc, fresh.doc)
    FROM index_docs
    FULL JOIN {{reconcile_index}} AS faults ON doc_id = faults.transaction_id
    LEFT JOIN (WITH sales AS (FROM stored_transactions) FROM {{sales_documents}}) AS fresh
        ON fresh.transaction_id = faults.transaction_id
)
SELECT target, row_key,
       CASE status WHEN 'missing' THEN 'inserted' WHEN 'differs' THEN 'replaced' WHEN 'orphan' THEN 'deleted'
                   ELSE 'kept' END AS action,
       total_sales, doc
FROM (FROM totals UNION ALL FROM documents)
