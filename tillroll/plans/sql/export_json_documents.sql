WITH sales AS (FROM txn_feed)
SELECT seq, transaction_id AS doc_id, doc FROM {{sales_documents}}
