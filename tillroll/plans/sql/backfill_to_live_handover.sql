WITH loaded AS (WITH sales AS (FROM {{valid_messages}} WHERE msg_time < '2024-10-16') FROM {{stored_amounts}})
SELECT target, row_key, loaded.amount AS backfill_amount, live.amount
FROM {{sales_stream_job}} AS live
LEFT JOIN loaded USING (target, row_key)
