WITH delays AS (
    SELECT date_trunc('month', calendar_dt)::DATE AS sales_month, (load_dt - calendar_dt)::INTEGER AS days_late,
           selling_retail_amt, cume_dist() OVER (PARTITION BY sales_month ORDER BY days_late) AS share_delivered
    FROM txn_lines WHERE calendar_dt BETWEEN DATE '2019-05-09' AND DATE '2021-07-29'
)
SELECT sales_month, days_late, count(*) AS line_count,
       coalesce(sum(selling_retail_amt), 0)::DECIMAL(22, 2) AS sales_amt, share_delivered
FROM delays GROUP BY ALL
