-- What each document loses to 50-byte strings that a document with a smaller id has too.
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
places AS (
    SELECT doc_id, place, bytes[place:place + 49] AS ahead
    FROM (SELECT doc_id, bytes, unnest(generate_series(1, octet_length(bytes))) AS place FROM texts)),
judged AS (
    SELECT *, octet_length(ahead) = 50 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS seen
    FROM places),
covered AS (
    SELECT doc_id, place, hex(ahead[1:1]) AS byte,
           bool_or(seen) OVER (along ROWS 49 PRECEDING) AS removed,
           bool_or(seen) OVER (along ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS last_removed
    FROM judged WINDOW along AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(place) AS n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND last_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
