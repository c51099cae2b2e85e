SELECT unnest(['transactionId', 'productId', 'productName', 'productPrice', 'productQuantity', 'productBrand',
               'totalAmount', 'currency', 'customerId', 'transactionDate', 'payMethod'])
