-- Each message once, with its text if that is strict JSON. DuckDB alone would let NaN and trailing commas pass.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS raw,
           regexp_replace(raw, '"(?:[^"\\]|\\.)*"|true|false|null', '0', 'g') AS skeleton
    FROM (SELECT DISTINCT * FROM txn_messages)
)
SELECT * EXCLUDE (raw, skeleton),
       CASE WHEN json_valid(raw) AND NOT regexp_matches(skeleton, '[nNiI]|,\s*[\]}]') THEN raw END AS body
FROM texts
