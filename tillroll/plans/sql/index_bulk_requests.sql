WITH sales AS {{current_sales}}
SELECT transaction_id AS doc_id,
       json_object('index', json_object('_index', 'transactions', '_id', transaction_id))::VARCHAR AS action_line,
       doc AS doc_line
FROM {{sales_documents}}
