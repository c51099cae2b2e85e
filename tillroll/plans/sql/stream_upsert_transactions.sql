WITH incoming AS {{last_messages}}
SELECT transaction_id, product_id, product_name, product_price, product_quantity, product_brand, total_amount,
       currency, customer_id, transaction_date, pay_method
FROM incoming
UNION ALL
SELECT * FROM stored_transactions ANTI JOIN incoming USING (transaction_id)
