WITH sales AS (FROM txn_feed)
SELECT seq,
       'Transaction{transactionId=' || texts[1] || ', productId=' || texts[2] || ', productName=' || texts[3]
       || ', productPrice=' || spelled[1] || ', productQuantity=' || product_quantity || ', productBrand=' || texts[4]
       || ', totalAmount=' || spelled[2] || ', currency=' || texts[5] || ', customerId=' || texts[6]
       || ', transactionDate='
       || coalesce(regexp_replace(strftime(transaction_date, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''), 'null')
       || ', payMethod=' || texts[7] || '}' AS line
FROM (
    SELECT *, list_transform([transaction_id, product_id, product_name, product_brand, currency, customer_id,
                              pay_method],
                             lambda text: chr(39) || coalesce(text, 'null') || chr(39)) AS texts
    FROM {{spelled_sales}}
)
