-- uses: core_transactions
WITH weekly AS (
    SELECT store_physical_location_no, year_wk, list(DISTINCT customer_card_id) AS shoppers,
           coalesce(sum(selling_retail_amt), 0)::DECIMAL(22, 2) AS sales_amt
    FROM core_transactions GROUP BY ALL
)
SELECT w.store_physical_location_no, w.year_wk, w.sales_amt, p.sales_amt AS prior_sales_amt,
       w.sales_amt::DOUBLE / nullif(p.sales_amt, 0) AS sales_ratio,
       len(w.shoppers) AS customers, len(p.shoppers) AS prior_customers,
       len(list_intersect(w.shoppers, p.shoppers)) AS kept_customers
FROM weekly w JOIN weekly p
    ON p.store_physical_location_no = w.store_physical_location_no
   AND p.year_wk::INTEGER = w.year_wk::INTEGER - 100
