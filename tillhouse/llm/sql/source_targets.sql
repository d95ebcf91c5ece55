-- Each document's words, and its source's share of 150% of all words, in two epochs at most.
-- Sources fill up in the order of cap per weight. Taking those before one as full gives a level
-- that is never too high, and is right for the first that is not full.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT *, (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filled - source_size))
              / (sum(weight) OVER () - sum(weight) OVER filled + weight) AS level
    FROM sources WINDOW filled AS (ORDER BY source_size / weight, source)),
targets AS (SELECT *, least(2 * source_size, weight * max(level) OVER ()) AS target FROM levels)
SELECT doc_id, size, source_size, target
FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
