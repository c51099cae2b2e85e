WITH pairs AS (
    SELECT transaction_id, doc_id, doc,
           json_object('currency', currency, 'customerId', customer_id, 'payMethod', pay_method,
                       'productBrand', product_brand, 'productId', product_id, 'productName', product_name,
                       'productPrice', product_price, 'productQuantity', product_quantity, 'totalAmount', total_amount,
                       'transactionDate', strftime(transaction_date, '%Y-%m-%d %H:%M:%S.%f'),
                       'transactionId', transaction_id) AS wanted
    FROM stored_transactions
    JOIN index_docs ON transaction_id = doc_id
), fields AS (
    SELECT transaction_id, name, coalesce(doc -> name, 'null') AS found, coalesce(wanted -> name, 'null') AS expected
    FROM (SELECT *, unnest(json_keys(wanted)) AS name FROM pairs)
)
SELECT transaction_id, 'differs' AS status,
       string_agg(lower(regexp_replace(name, '([A-Z])', '_\1')), ',' ORDER BY name) AS differing_columns
FROM fields
WHERE NOT coalesce(try_cast(concat(found, '') AS DOUBLE) = try_cast(concat(expected, '') AS DOUBLE), found = expected)
GROUP BY transaction_id
UNION ALL
SELECT transaction_id, 'missing', NULL FROM stored_transactions ANTI JOIN index_docs ON transaction_id = doc_id
UNION ALL
SELECT doc_id, 'orphan', NULL FROM index_docs ANTI JOIN stored_transactions ON transaction_id = doc_id
