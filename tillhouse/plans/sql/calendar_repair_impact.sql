-- uses: repaired_days
SELECT l.calendar_dt, source_year_wk, year_wk,
       CASE WHEN d.calendar_dt IS NULL THEN 'missing'
            WHEN year_wk IS NULL THEN 'dropped'
            WHEN source_year_wk IS NULL THEN 'filled'
            WHEN source_year_wk <> year_wk THEN 'overridden'
            WHEN year_wk <> d.year || d.week THEN 'stale'
            ELSE 'unchanged' END AS outcome,
       count(*) AS line_count, coalesce(sum(selling_retail_amt), 0)::DECIMAL(22, 2) AS sales_amt
FROM txn_lines l LEFT JOIN repaired_days d ON d.calendar_dt = l.calendar_dt AND region = 'atlantic'
WHERE l.calendar_dt IS NOT NULL
GROUP BY ALL
