-- Turns the rows of a relation called members into one typed transaction, and its fault, per message.
SELECT msg_partition, msg_offset,
       max(text) FILTER (name = 'transactionId') AS transaction_id,
       max(text) FILTER (name = 'productId') AS product_id,
       max(text) FILTER (name = 'productName') AS product_name,
       coalesce(try_cast(max(text) FILTER (name = 'productPrice') AS DOUBLE), 0) AS product_price,
       coalesce(try_cast(max(text) FILTER (name = 'productQuantity') AS INTEGER), 0) AS product_quantity,
       max(text) FILTER (name = 'productBrand') AS product_brand,
       coalesce(try_cast(max(text) FILTER (name = 'totalAmount') AS DOUBLE), 0) AS total_amount,
       max(text) FILTER (name = 'currency') AS currency,
       max(text) FILTER (name = 'customerId') AS customer_id,
       try_cast(max(text) FILTER (name = 'transactionDate' AND text >= '0001' AND regexp_full_match(
           text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')) AS TIMESTAMP) AS transaction_date,
       max(text) FILTER (name = 'payMethod') AS pay_method,
       CASE WHEN bool_or(name NOT IN {{declared_fields}}) THEN 'unknown_field'
            WHEN bool_or(kind IN ('object', 'array')
                         OR name IN ('productPrice', 'totalAmount') AND kind NOT IN ('null', 'integer', 'decimal')
                         OR name = 'productQuantity' AND kind != 'null'
                            AND (kind != 'integer' OR try_cast(text AS INTEGER) IS NULL)) THEN 'wrong_type'
            WHEN count(*) FILTER (name IN ('transactionId', 'productName', 'transactionDate') AND kind != 'null') < 3
                THEN 'missing_field'
            WHEN transaction_date IS NULL THEN 'bad_time'
            WHEN bool_or(length(text) > 255) THEN 'too_long' END AS fault
FROM members
GROUP BY msg_partition, msg_offset
