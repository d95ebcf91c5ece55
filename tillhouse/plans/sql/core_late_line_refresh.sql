-- uses: core_transactions, member_lines, outlet_stores
SELECT calendar_dt, rows_before, rows_added, sales_amt, margin_amt
FROM (
    SELECT calendar_dt, coalesce(sum(selling_retail_amt), 0)::DECIMAL(22, 2) AS sales_amt,
           coalesce(sum(e2e_margin), 0)::DECIMAL(30, 7) AS margin_amt
    FROM core_transactions GROUP BY calendar_dt
) JOIN (
    SELECT calendar_dt, count(*) FILTER (load_dt <= DATE '2021-07-30') AS rows_before,
           count(*) FILTER (load_dt > DATE '2021-07-30') AS rows_added
    FROM member_lines JOIN outlet_stores USING (retail_outlet_location_sk) GROUP BY calendar_dt
) USING (calendar_dt)
