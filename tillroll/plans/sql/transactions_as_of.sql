SELECT transaction_id, product_id, product_name, product_price, product_quantity, product_brand, total_amount,
       currency, customer_id, transaction_date, pay_method, msg_time AS known_since
FROM {{valid_messages}}
WHERE msg_time < TIMESTAMP '2024-10-01'
QUALIFY seq = max(seq) OVER (PARTITION BY transaction_id)
