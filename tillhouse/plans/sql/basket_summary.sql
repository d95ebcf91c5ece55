-- uses: core_transactions
SELECT transaction_rk, customer_card_id, min(calendar_dt) AS basket_dt,
       min(store_physical_location_no) AS store_physical_location_no,
       count(*) AS row_count, count(DISTINCT item_sk) AS item_count,
       coalesce(sum(selling_retail_amt), 0)::DECIMAL(22, 2) AS sales_amt,
       sum(least(selling_retail_amt, 0))::DECIMAL(22, 2) AS return_amt,
       coalesce(sum(selling_retail_amt) FILTER (promo_sales_ind_cd IN ('Y', 'y')), 0)::DECIMAL(22, 2)
           AS promo_amt,
       coalesce(sum(e2e_margin), 0)::DECIMAL(30, 7) AS margin_amt,
       count(e2e_margin) = count(*) AS margin_complete
FROM core_transactions GROUP BY transaction_rk, customer_card_id
