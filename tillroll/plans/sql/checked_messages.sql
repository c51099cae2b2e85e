-- Every message but the JSON literal null, decoded, with the reason if it is invalid.
WITH members AS {{message_members}}
SELECT * EXCLUDE (fault),
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN len(json_keys(body)) = 0 THEN 'missing_field'
            ELSE fault END AS reason
FROM {{message_texts}} AS message
LEFT JOIN {{checked_members}} AS checked USING (msg_partition, msg_offset)
WHERE json_type(body) IS DISTINCT FROM 'NULL'
