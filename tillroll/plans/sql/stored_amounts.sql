-- What the five targets hold for a relation called sales.
SELECT target, row_key, total_sales AS amount FROM {{listed_totals}}
UNION ALL
SELECT unnest(['transactions', 'index']), transaction_id, max_by(total_amount, seq) FROM sales GROUP BY transaction_id
