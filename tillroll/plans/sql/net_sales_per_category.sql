SELECT sale_day AS transaction_date, product_name AS category,
       count(*) FILTER (is_current) AS transactions,
       coalesce(sum(amount) FILTER (is_current), 0)::DOUBLE AS net_sales,
       count(*) FILTER (NOT is_current) AS superseded,
       coalesce(sum(amount) FILTER (NOT is_current), 0)::DOUBLE AS overcount
FROM (SELECT *, seq = max(seq) OVER (PARTITION BY transaction_id) AS is_current FROM {{countable_sales}})
GROUP BY sale_day, product_name
