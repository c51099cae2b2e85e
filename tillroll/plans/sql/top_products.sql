SELECT year, month, category,
       (row_number() OVER (PARTITION BY year, month, category ORDER BY units DESC, product_id))::INTEGER AS place,
       product_id, units, transactions
FROM (
    SELECT year(sale_day)::INTEGER AS year, month(sale_day)::INTEGER AS month, product_name AS category, product_id,
           sum(product_quantity)::BIGINT AS units, count(*) AS transactions
    FROM {{current_sales}}
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
