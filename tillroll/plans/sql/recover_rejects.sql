WITH mended AS (
    SELECT *, CASE
        WHEN name IN ('productPrice', 'totalAmount') AND regexp_full_match(text, '-?\d+(\.\d+)?') THEN text
        WHEN name = 'productQuantity' AND (kind = 'decimal' OR regexp_full_match(text, '-?\d+'))
            THEN try_cast(trunc(text::DOUBLE) AS INTEGER)::VARCHAR
        WHEN name = 'transactionDate' AND kind = 'integer'
            THEN strftime(try(epoch_ms(text::BIGINT)), '%Y-%m-%d %H:%M:%S.%f')
        WHEN name = 'transactionDate' AND text[9:10] != '00'
             AND regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d\.\d{1,6}')
            THEN strftime(try_cast(text[:8] || '01 00' || text[14:] AS TIMESTAMP)
                          + to_days(text[9:10]::INTEGER - 1) + to_hours(text[12:13]::INTEGER), '%Y-%m-%d %H:%M:%S.%f')
        END AS meant
    FROM {{message_members}}
    SEMI JOIN {{ingest_rejects}} AS rejects USING (msg_partition, msg_offset)
), members AS (
    SELECT msg_partition, msg_offset, name, coalesce(meant, text) AS text,
           CASE WHEN meant IS NULL THEN kind ELSE 'integer' END AS kind
    FROM mended
)
SELECT * EXCLUDE (fault) FROM {{checked_members}}
WHERE fault IS NULL
