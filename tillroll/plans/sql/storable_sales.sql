-- The countable rows whose texts fit the transactions table.
SELECT * FROM {{countable_sales}}
WHERE greatest(length(transaction_id), length(product_id), length(product_name), length(product_brand),
               length(currency), length(customer_id), length(pay_method)) <= 255
