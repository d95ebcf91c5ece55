-- uses: core_transactions
WITH weekly AS (
    SELECT year_wk, year_wk_prev, national_banner_desc, count(DISTINCT transaction_rk) AS baskets,
           count(DISTINCT customer_card_id) AS customers,
           coalesce(sum(selling_retail_amt), 0)::DECIMAL(22, 2) AS sales_amt,
           coalesce(sum(e2e_margin), 0)::DECIMAL(30, 7) AS margin_amt,
           margin_amt::DOUBLE / nullif(sum(selling_retail_amt) FILTER (e2e_margin IS NOT NULL), 0)
               AS margin_rate
    FROM core_transactions GROUP BY year_wk, year_wk_prev, national_banner_desc
)
SELECT w.* EXCLUDE (year_wk_prev), p.sales_amt AS prev_sales_amt,
       w.sales_amt::DOUBLE / nullif(p.sales_amt, 0) AS sales_ratio
FROM weekly w LEFT JOIN weekly p
    ON p.year_wk = w.year_wk_prev AND p.national_banner_desc IS NOT DISTINCT FROM w.national_banner_desc
