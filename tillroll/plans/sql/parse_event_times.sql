SELECT transaction_id, transaction_date AS time_text, event_time, event_time::DATE AS event_date,
       year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month,
       strftime(event_time, '%Y-%m-%d %H:%M:%S.%f') AS formatted
FROM {{timed_checkouts}}
