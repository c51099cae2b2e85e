WITH messages AS (
    SELECT msg_partition, msg_offset, total_amount::DECIMAL(18, 2) AS amount,
           min(msg_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY msg_partition) AS stop_offset
    FROM (SELECT DISTINCT msg_partition, msg_offset FROM txn_messages)
    LEFT JOIN {{checked_messages}} AS checked USING (msg_partition, msg_offset)
)
SELECT msg_partition, stop_offset,
       count(amount) FILTER (stop_offset IS NULL OR msg_offset < stop_offset) AS accepted,
       coalesce(sum(amount) FILTER (stop_offset IS NULL OR msg_offset < stop_offset), 0)::DOUBLE AS accepted_sales,
       count(*) FILTER (msg_offset >= stop_offset) AS held_back
FROM messages
GROUP BY msg_partition, stop_offset
