WITH incoming AS (
    SELECT transaction_id, sale_day, amount FROM {{current_sales}}
), stored AS (
    SELECT transaction_id, transaction_date::DATE AS sale_day, total_amount::DECIMAL(18, 2) AS amount
    FROM stored_transactions
), merged AS (
    SELECT * FROM incoming UNION ALL SELECT * FROM stored ANTI JOIN incoming USING (transaction_id)
), differences AS (
    (FROM stored EXCEPT FROM merged) UNION ALL (FROM merged EXCEPT FROM stored)
)
SELECT sale_day AS transaction_date,
       count(*) FILTER (is_old) AS old_transactions, coalesce(sum(amount) FILTER (is_old), 0)::DOUBLE AS old_sales,
       count(*) FILTER (NOT is_old) AS new_transactions,
       coalesce(sum(amount) FILTER (NOT is_old), 0)::DOUBLE AS new_sales
FROM (SELECT *, true AS is_old FROM stored UNION ALL SELECT *, false FROM merged)
WHERE sale_day IN (SELECT sale_day FROM differences)
GROUP BY sale_day
