-- uses: core_transactions
WITH weekly AS (
    SELECT customer_card_id, year_wk, ad_week_start_date, year_wk_prev,
           count(DISTINCT transaction_rk) FILTER (selling_retail_amt > 0) AS baskets,
           coalesce(sum(selling_retail_amt), 0)::DECIMAL(22, 2) AS sales_amt,
           coalesce(sum(e2e_margin), 0)::DECIMAL(30, 7) AS margin_amt
    FROM core_transactions GROUP BY ALL
)
SELECT w.* EXCLUDE (year_wk_prev), coalesce(p.sales_amt, 0)::DECIMAL(22, 2) AS prev_sales_amt,
       (sum(w.margin_amt) OVER (PARTITION BY w.customer_card_id ORDER BY w.ad_week_start_date))
           ::DECIMAL(30, 7) AS cum_margin_amt
FROM weekly w LEFT JOIN weekly p ON p.customer_card_id = w.customer_card_id AND p.year_wk = w.year_wk_prev
