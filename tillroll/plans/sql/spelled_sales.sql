-- A relation called sales, with price and amount as text: plain below ten million, with an exponent from there on.
SELECT *, list_transform([product_price, total_amount], lambda x: CASE
           WHEN abs(x) < 1e7 THEN x::VARCHAR
           ELSE regexp_replace(printf('%.14e', x), '(\.\d+?)0*e\+0?', '\1E') END) AS spelled
FROM sales
