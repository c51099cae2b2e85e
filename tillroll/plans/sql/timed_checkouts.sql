-- The checkouts with their time, where it is valid, and their line total.
SELECT *, product_price::DECIMAL(20, 2) * product_quantity AS amount,
       CASE WHEN transaction_date >= '0001'
                 AND regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
            THEN try_cast(transaction_date AS TIMESTAMP) END AS event_time
FROM checkouts
