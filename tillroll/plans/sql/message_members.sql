-- The last value of each top-level member of the messages that are JSON objects.
SELECT msg_partition, msg_offset, msg_time, member.key AS name, member.value ->> '$' AS text,
       CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                        WHEN 'DOUBLE' THEN 'decimal' ELSE lower(member.type) END AS kind
FROM {{message_texts}} AS message, json_each(CASE WHEN json_type(body) = 'OBJECT' THEN body END) AS member
QUALIFY member.id = max(member.id) OVER (PARTITION BY msg_partition, msg_offset, member.key)
