SELECT msg_partition, msg_offset,
       transaction_id, product_id, product_name, product_price, product_quantity, product_brand, total_amount,
       currency, customer_id, transaction_date, pay_method
FROM {{valid_messages}}
