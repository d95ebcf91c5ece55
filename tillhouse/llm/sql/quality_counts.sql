-- Each document's words, symbols and repeats, and whether it is too short or too repetitive.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest([{'place': place, 'five': words[place:place + 4]}
                           FOR place IN generate_series(1, len(words) - 4)], max_depth := 2)
    FROM split),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1), range(5) steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
