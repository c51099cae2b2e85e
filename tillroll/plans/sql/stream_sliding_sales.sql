SELECT time_bucket(INTERVAL 15 MINUTES, transaction_date) - to_minutes(earlier) AS window_start,
       product_name AS category, count(*) AS row_count, sum(amount)::DOUBLE AS total_sales
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM {{countable_sales}})
GROUP BY ALL
