SELECT transaction_id, count(*) AS messages,
       count(*) FILTER (msg_key IS DISTINCT FROM encode(transaction_id)) AS miskeyed_messages,
       count(DISTINCT msg_partition) > 1 AS spans_partitions
FROM {{valid_messages}}
GROUP BY transaction_id
HAVING miskeyed_messages > 0 OR spans_partitions
