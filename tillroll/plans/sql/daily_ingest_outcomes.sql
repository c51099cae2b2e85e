SELECT *, messages / sum(messages) OVER (PARTITION BY arrival_date) AS share
FROM (
    SELECT landed.msg_time::DATE AS arrival_date,
           CASE WHEN checked.msg_time IS NULL THEN 'skipped' ELSE coalesce(reason, 'accepted') END AS outcome,
           count(DISTINCT (msg_partition, msg_offset)) AS messages, count(*) - messages AS copies
    FROM txn_messages AS landed
    LEFT JOIN {{checked_messages}} AS checked USING (msg_partition, msg_offset)
    GROUP BY 1, 2
)
