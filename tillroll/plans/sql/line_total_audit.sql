SELECT seq, transaction_id, total_amount, expected::DOUBLE AS expected_amount, (stated - expected)::DOUBLE AS difference
FROM (
    SELECT *, total_amount::DECIMAL(20, 2) AS stated, product_price::DECIMAL(20, 2) * product_quantity AS expected
    FROM txn_feed
)
WHERE stated != expected
