WITH paused AS (
    SELECT *, transaction_date - INTERVAL 30 MINUTES
              > lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date, seq) AS opens
    FROM {{countable_sales}}
    WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY transaction_date, seq) AS visit
    FROM paused
)
SELECT customer_id, min(transaction_date) AS session_start, max(transaction_date) AS session_end,
       count(*) AS row_count, sum(amount)::DOUBLE AS total_sales
FROM numbered
GROUP BY customer_id, visit
