SELECT transaction_id, product_id, product_name, product_price, product_quantity, product_brand, total_amount,
       currency, customer_id, transaction_date, pay_method, seq,
       count(*) OVER (PARTITION BY transaction_id) AS arrivals
FROM {{countable_sales}}
QUALIFY seq = max(seq) OVER (PARTITION BY transaction_id)
