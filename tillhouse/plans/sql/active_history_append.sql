-- uses: enriched_lines
SELECT snapshot_dt, count(DISTINCT customer_card_id) AS active_customers,
       if(snapshot_dt <= DATE '2021-07-29', 'cold_start', 'appended') AS origin
FROM (SELECT DATE '2019-08-08' + 7 * n::INTEGER AS snapshot_dt FROM range(117) weeks(n))
LEFT JOIN (SELECT DISTINCT customer_card_id, calendar_dt FROM enriched_lines WHERE selling_retail_amt > 0)
    ON calendar_dt > snapshot_dt - 84 AND calendar_dt <= snapshot_dt
GROUP BY snapshot_dt
