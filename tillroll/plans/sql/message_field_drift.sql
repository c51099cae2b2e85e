SELECT name AS field_name, kind AS json_type, name IN {{declared_fields}} AS declared,
       count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM {{message_members}}
GROUP BY name, kind
