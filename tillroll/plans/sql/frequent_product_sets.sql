WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, sale_day) AS basket, product_id
    FROM {{current_sales}}
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), needed AS (
    SELECT greatest(2, max(basket) * 0.0005) FROM items
), singles AS (
    SELECT * FROM items QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM needed)
), pairs AS (
    SELECT basket, [one.product_id, other.product_id] AS products
    FROM singles AS one JOIN singles AS other USING (basket)
    WHERE one.product_id < other.product_id
    QUALIFY count(*) OVER (PARTITION BY one.product_id, other.product_id) >= (FROM needed)
), triples AS (
    SELECT basket, pairs.products || [product_id] AS products
    FROM pairs JOIN singles USING (basket)
    WHERE pairs.products[-1] < product_id
    QUALIFY count(*) OVER (PARTITION BY pairs.products, product_id) >= (FROM needed)
), quadruples AS (
    SELECT basket, triples.products || [product_id] AS products
    FROM triples JOIN singles USING (basket)
    WHERE triples.products[-1] < product_id
    QUALIFY count(*) OVER (PARTITION BY triples.products, product_id) >= (FROM needed)
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (SELECT max(basket) FROM items) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY products
