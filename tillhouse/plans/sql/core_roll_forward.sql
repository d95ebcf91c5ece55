-- uses: later_core
SELECT calendar_dt, count(*) AS row_count, count(DISTINCT customer_card_id) AS customers,
       coalesce(sum(selling_retail_amt), 0)::DECIMAL(22, 2) AS sales_amt,
       coalesce(sum(e2e_margin), 0)::DECIMAL(30, 7) AS margin_amt,
       calendar_dt <= DATE '2021-07-29' AS carried
FROM later_core GROUP BY calendar_dt
