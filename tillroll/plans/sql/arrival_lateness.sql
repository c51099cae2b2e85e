SELECT msg_time::DATE AS arrival_date,
       CASE WHEN delay < 0 THEN 'future' WHEN delay < 60e3 THEN 'under_1_minute' WHEN delay < 3600e3 THEN 'under_1_hour'
            WHEN delay < 86400e3 THEN 'under_1_day' WHEN delay < 30 * 86400e3 THEN 'under_30_days'
            ELSE 'later' END AS band,
       count(*) AS messages, sum(amount)::DOUBLE AS total_sales, max(delay) AS max_delay_ms
FROM (
    SELECT *, epoch_ms(msg_time) - epoch_ms(strftime(transaction_date, '%Y-%m-%d %H:%M:%S.%g')::TIMESTAMP) AS delay
    FROM {{valid_messages}}
)
GROUP BY 1, 2
