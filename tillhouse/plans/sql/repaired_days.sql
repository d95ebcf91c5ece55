-- One calendar row per region and date, with its fiscal fields repaired.
WITH source AS (
    SELECT * REPLACE (try_cast(replace(calendar_dt, 'D', '') AS DATE) AS calendar_dt),
           lower(region_desc) AS region
    FROM ad_calendar
    WHERE regexp_full_match(replace(calendar_dt, 'D', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), kept AS (
    SELECT *, year(fiscal_year_no) || lpad(ad_week_no::VARCHAR, 2, '0') AS source_year_wk
    FROM source
    QUALIFY row_number() OVER (
        PARTITION BY region, calendar_dt
        ORDER BY fiscal_year_no, ad_week_no, ad_week_end_dt, cal_year_no, cal_month_no, cal_qtr_no,
                 day_of_week_nm, fiscal_qtr_no, fiscal_per) = 1
), year_starts AS (
    SELECT y, make_date(y - 1, 4, 29) + shift::INTEGER AS first_dt
    FROM range(1900, 2200) years(y), range(7) shifts(shift)
    WHERE dayname(first_dt) = 'Thursday'
), counted AS (
    SELECT *, calendar_dt - first_dt AS n, calendar_dt >= DATE '2021-04-29' AS computed
    FROM kept ASOF JOIN year_starts ON calendar_dt >= first_dt
)
SELECT region, calendar_dt, source_year_wk,
       CASE WHEN n < 7 THEN y || '01'
            WHEN source_year_wk IS NOT NULL THEN source_year_wk
            WHEN computed THEN printf('%d%02d', y, n // 7 + 1) END AS year_wk,
       if(computed, y, year(fiscal_year_no))::INTEGER AS "year",
       lpad(if(computed, n // 7 + 1, ad_week_no)::VARCHAR, 2, '0') AS "week",
       if(computed, least(n // 91 + 1, 4), fiscal_qtr_no)::INTEGER AS "quarter",
       if(computed, printf('%dP%02d', y, least(n // 28 + 1, 13)), fiscal_per) AS "period",
       cal_year_no, cal_month_no, cal_qtr_no, day_of_week_nm
FROM counted
