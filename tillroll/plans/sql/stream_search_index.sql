SELECT 'transactions' AS index_name, doc_id, doc FROM {{indexed_documents}}
