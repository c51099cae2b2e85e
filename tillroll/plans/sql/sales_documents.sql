-- A relation called sales, with each row's search document.
SELECT *, format(
           '{{"transactionId":{},"productId":{},"productName":{},"productPrice":{},"productQuantity":{},'
           || '"productBrand":{},"totalAmount":{},"currency":{},"customerId":{},"transactionDate":{},"payMethod":{}}}',
           texts[1], texts[2], texts[3], coalesce(spelled[1], 'null'), coalesce(product_quantity::VARCHAR, 'null'),
           texts[4], coalesce(spelled[2], 'null'), texts[5], texts[6], texts[7], texts[8]) AS doc
FROM (
    SELECT *, list_transform([transaction_id, product_id, product_name, product_brand, currency, customer_id,
                              strftime(transaction_date, '%Y-%m-%d %H:%M:%S.%f'), pay_method],
                             lambda text: coalesce(to_json(text)::VARCHAR, 'null')) AS texts
    FROM {{spelled_sales}}
)
