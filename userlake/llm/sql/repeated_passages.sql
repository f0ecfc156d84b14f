WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), strings AS (
    SELECT doc_id, place, bytes[place:place + 49] AS string
    FROM (SELECT *, unnest(generate_series(1, octet_length(bytes))) AS place FROM texts)
), repeats AS (
    SELECT doc_id, place, hex(string[1:1]) AS byte, octet_length(string) = 50 AND doc_id > first_id AS is_repeat
    FROM strings JOIN (SELECT string, min(doc_id) AS first_id FROM strings GROUP BY string) USING (string)
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (in_order ROWS 49 PRECEDING) AS removed,
           bool_or(is_repeat) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM repeats
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
