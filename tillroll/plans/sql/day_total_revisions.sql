SELECT sale_day AS transaction_date, arrival_date, (row_number() OVER revisions)::INTEGER AS revision,
       amount::DOUBLE AS added_sales, (sum(amount) OVER revisions)::DOUBLE AS total_sales
FROM (SELECT sale_day, msg_time::DATE AS arrival_date, sum(amount) AS amount FROM {{valid_messages}} GROUP BY ALL)
WINDOW revisions AS (PARTITION BY sale_day ORDER BY arrival_date)
