WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM reachable_drops WHERE line_no <> 1
), unquoted AS (
    SELECT *, [nullif(trim(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), ' '), '') FOR x IN raw] AS f
    FROM split
), classified AS (
    SELECT *, CASE
        WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
        WHEN len(raw) <> 4 OR array_to_string(raw, ',') <> line_text THEN 'malformed'
        WHEN f[1] IS NULL OR f[2] IS NULL THEN 'no_key'
        WHEN f[3] IS NULL OR try_cast(f[3] AS DATE)::VARCHAR IS DISTINCT FROM f[3] THEN 'bad_date'
        ELSE 'ok' END AS status
    FROM unquoted
)
SELECT file_name, line_no, status,
       if(status = 'ok', f[1], NULL) AS customer_card_sk, if(status = 'ok', f[2], NULL) AS customer_card_id,
       if(status = 'ok', f[3], NULL)::DATE AS listed_dt, if(status = 'ok', f[4], NULL) AS note
FROM classified
