-- The existing documents, replaced or joined by that of each transaction's last valid message.
WITH sales AS {{last_messages}}
SELECT transaction_id AS doc_id, doc FROM {{sales_documents}}
UNION ALL
SELECT doc_id, doc FROM index_docs ANTI JOIN sales ON doc_id = transaction_id
