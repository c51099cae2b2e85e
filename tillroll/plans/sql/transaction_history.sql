WITH compared AS (
    SELECT transaction_id, seq, total_amount,
           CASE WHEN row_number() OVER id > 1 THEN concat_ws(',',
               CASE WHEN currency IS DISTINCT FROM lag(currency) OVER id THEN 'currency' END,
               CASE WHEN customer_id IS DISTINCT FROM lag(customer_id) OVER id THEN 'customer_id' END,
               CASE WHEN pay_method IS DISTINCT FROM lag(pay_method) OVER id THEN 'pay_method' END,
               CASE WHEN product_brand IS DISTINCT FROM lag(product_brand) OVER id THEN 'product_brand' END,
               CASE WHEN product_id IS DISTINCT FROM lag(product_id) OVER id THEN 'product_id' END,
               CASE WHEN product_name IS DISTINCT FROM lag(product_name) OVER id THEN 'product_name' END,
               CASE WHEN product_price IS DISTINCT FROM lag(product_price) OVER id THEN 'product_price' END,
               CASE WHEN product_quantity IS DISTINCT FROM lag(product_quantity) OVER id THEN 'product_quantity' END,
               CASE WHEN total_amount IS DISTINCT FROM lag(total_amount) OVER id THEN 'total_amount' END,
               CASE WHEN transaction_date IS DISTINCT FROM lag(transaction_date) OVER id THEN 'transaction_date' END
           ) END AS changed
    FROM {{countable_sales}}
    WINDOW id AS (PARTITION BY transaction_id ORDER BY seq)
), numbered AS (
    SELECT *, count(*) FILTER (changed IS DISTINCT FROM '') OVER (PARTITION BY transaction_id ORDER BY seq) AS version
    FROM compared
)
SELECT transaction_id, version::INTEGER AS version, min(seq) AS from_seq,
       lead(min(seq)) OVER (PARTITION BY transaction_id ORDER BY version) AS to_seq,
       count(*) AS arrivals, min_by(total_amount, seq) AS total_amount,
       max(nullif(changed, '')) AS changed_columns
FROM numbered
GROUP BY transaction_id, version
