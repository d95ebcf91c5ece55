-- uses: attach_store_number
WITH trading AS (
    SELECT store_physical_location_no, calendar_dt, count(*) AS n FROM attach_store_number
    WHERE calendar_dt BETWEEN DATE '2019-05-09' AND DATE '2021-07-29' GROUP BY ALL
)
SELECT a.store_physical_location_no, a.calendar_dt + 1 AS gap_start, b.calendar_dt - 1 AS gap_end,
       (b.calendar_dt - a.calendar_dt - 1)::INTEGER AS gap_days, a.n AS lines_before, b.n AS lines_after
FROM trading a ASOF JOIN trading b
    ON a.store_physical_location_no = b.store_physical_location_no AND a.calendar_dt < b.calendar_dt
WHERE gap_days > 0
