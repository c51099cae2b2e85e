SELECT min(seq) AS seq, * EXCLUDE (seq, sale_day, amount)
FROM {{countable_sales}}
GROUP BY ALL
