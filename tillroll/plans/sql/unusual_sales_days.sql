WITH daily AS (
    SELECT sale_day, (sum(amount) * 100)::BIGINT AS cents FROM {{countable_sales}} GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(sale_day) - 28, max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day FROM daily
), compared AS (
    SELECT sale_day, coalesce(cents, 0) AS sold,
           median(coalesce(cents, 0)) OVER (ORDER BY sale_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual
    FROM calendar LEFT JOIN daily USING (sale_day)
)
SELECT sale_day AS transaction_date, sold / 100 AS total_sales, usual / 100 AS usual_sales,
       CASE WHEN sold > 2 * usual THEN 'high' WHEN sold < usual / 2 THEN 'low' END AS direction
FROM compared
WHERE usual > 0 AND direction IS NOT NULL
