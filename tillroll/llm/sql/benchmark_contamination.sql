WITH worded AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), passages AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS size,
           unnest(list_transform(range(1, len(words) - size + 2),
                                 lambda n: array_to_string(words[n:n + size - 1], ' '))) AS passage
    FROM worded WHERE doc_id IS NULL AND len(words) > 0
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded WHERE doc_id IS NOT NULL
), windows AS (
    SELECT doc_id, place, size,
           string_agg(word, ' ') OVER (PARTITION BY doc_id, size ORDER BY place
                                       ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS passage
    FROM numbered, (SELECT DISTINCT size FROM passages)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS words_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + size)) AS hit FROM windows JOIN passages USING (passage, size))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
