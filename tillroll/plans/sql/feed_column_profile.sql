SELECT coalesce(strftime(transaction_date, '%Y-%m'), 'unknown') AS period, column_name, count(*) AS row_count,
       count(*) - count(text) AS null_values, count(*) FILTER (text = '') AS empty_values,
       count(*) FILTER (length(text) > 255) AS overlong_values, count(DISTINCT text) AS distinct_values,
       max(length(text))::INTEGER AS max_length
FROM txn_feed UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (transaction_id, product_id, product_name, product_brand, currency, customer_id, pay_method)
)
GROUP BY 1, 2
