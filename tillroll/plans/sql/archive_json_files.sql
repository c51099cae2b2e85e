SELECT coalesce(strftime(transaction_date, '%Y-%m'), 'unknown') AS archive_month, count(*) AS documents,
       coalesce(sum(total_amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_sales,
       11 * count(*) - count(transaction_id) - count(product_id) - count(product_name) - count(product_price)
           - count(product_quantity) - count(product_brand) - count(total_amount) - count(currency)
           - count(customer_id) - count(transaction_date) - count(pay_method) AS null_values,
       min(transaction_date) AS first_time, max(transaction_date) AS last_time
FROM stored_transactions
GROUP BY 1
