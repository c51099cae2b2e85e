WITH parts AS (
    SELECT year(sale_day)::INTEGER AS year, month(sale_day)::INTEGER AS month, currency, dimension, label,
           count(*) AS transactions, sum(amount) AS amount, (sum(amount) * 100)::BIGINT AS cents
    FROM (
        SELECT *, unnest(['category', 'brand', 'pay_method']) AS dimension,
               unnest([product_name, product_brand, pay_method]) AS label
        FROM {{current_sales}}
    )
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (amount, cents), amount::DOUBLE AS total_sales,
       cents / nullif(sum(cents) OVER (PARTITION BY year, month, currency, dimension), 0) AS share
FROM parts
