SELECT event_time::DATE AS transaction_date, product_name AS category, count(*) AS messages,
       sum(amount)::DOUBLE AS total_sales
FROM {{timed_checkouts}}
WHERE event_time IS NOT NULL AND product_name IS NOT NULL AND amount IS NOT NULL
  AND greatest(length(transaction_id), length(product_id), length(product_name), length(product_brand),
               length(currency), length(customer_id), length(pay_method)) <= 255
GROUP BY ALL
