WITH starts AS (
    SELECT y, make_date(y - 1, 4, 29) + shift::INTEGER AS first_dt
    FROM range(1900, 2200) years(y), range(7) shifts(shift)
    WHERE dayname(first_dt) = 'Thursday'
), spans AS (
    SELECT *, lead(first_dt) OVER (ORDER BY y) - 1 AS last_dt FROM starts
)
SELECT y::INTEGER AS "year", first_dt, last_dt, ((last_dt - first_dt + 1) // 7)::INTEGER AS "weeks",
       count(DISTINCT calendar_dt) AS trading_days,
       coalesce(sum(selling_retail_amt), 0)::DECIMAL(22, 2) AS sales_amt
FROM spans JOIN txn_lines ON calendar_dt BETWEEN first_dt AND last_dt
GROUP BY y, first_dt, last_dt
