SELECT currency, grain,
       CASE grain WHEN 'all' THEN 'all' WHEN 'year' THEN strftime(sale_day, '%Y')
                  WHEN 'month' THEN strftime(sale_day, '%Y-%m') ELSE sale_day::VARCHAR END AS period,
       CASE grain WHEN 'day_category' THEN product_name END AS category,
       count(*) AS row_count, sum(amount)::DOUBLE AS total_sales
FROM (SELECT *, unnest(['day_category', 'day', 'month', 'year', 'all']) AS grain FROM {{countable_sales}})
GROUP BY 1, 2, 3, 4
