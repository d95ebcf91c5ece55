-- uses: core_transactions
SELECT CASE grouping("year", "quarter", "period")
           WHEN 0 THEN 'period' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS time_level,
       "year", "quarter", "period", grouping(lvl2_id) = 0 AS by_department, lvl2_id,
       count(DISTINCT customer_card_id) AS customers, count(DISTINCT transaction_rk) AS baskets,
       coalesce(sum(selling_retail_amt), 0)::DECIMAL(22, 2) AS sales_amt,
       coalesce(sum(e2e_margin), 0)::DECIMAL(30, 7) AS margin_amt
FROM core_transactions
GROUP BY ROLLUP ("year", "quarter", "period"), ROLLUP (lvl2_id)
HAVING count(*) > 0
