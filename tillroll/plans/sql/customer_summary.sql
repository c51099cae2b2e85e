SELECT customer_id, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
       count(*) AS transactions, count(DISTINCT sale_day) AS active_days, sum(amount)::DOUBLE AS total_spent,
       first(product_name ORDER BY in_category DESC, product_name) AS favourite_category
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, product_name) AS in_category FROM {{current_sales}})
WHERE customer_id IS NOT NULL
GROUP BY customer_id
