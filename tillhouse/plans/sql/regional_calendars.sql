-- Every region's repaired calendar, each week linked to the one before.
-- uses: repaired_days
SELECT * EXCLUDE (source_year_wk)
FROM repaired_days
JOIN (
    SELECT region, year_wk, min(calendar_dt) AS ad_week_start_date,
           lag(year_wk) OVER (PARTITION BY region ORDER BY max(calendar_dt)) AS year_wk_prev
    FROM repaired_days WHERE year_wk IS NOT NULL GROUP BY region, year_wk
) USING (region, year_wk)
