-- Where the words of a license phrase stand in a row, in each document.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
labelled AS (
    SELECT doc_id, [
        CASE WHEN words[place:place + 1] = ['cc', 'by'] THEN 'cc-by'
             WHEN words[place:place + 2] = ['general', 'public', 'license'] THEN 'gpl'
             WHEN words[place:place + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END
        FOR place IN generate_series(1, len(words))] AS marks
    FROM split),
found AS (
    SELECT *, [place FOR place IN range(len(marks)) IF marks[place + 1] IS NOT NULL] AS places
    FROM labelled)
SELECT doc_id, len(marks) AS n_words, len(places) AS n_base,
       list_min(places) AS first_word, list_max(places) AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(marks)), ','), '') AS base_labels
FROM found
