-- The purchases of each article and ad week.
-- uses: core_transactions
SELECT item_no, year_wk, sum(quantity) AS units, sum(selling_retail_amt) AS amount,
       coalesce(sum(e2e_margin), 0) AS margin,
       avg(if(promo_sales_ind_cd IN ('Y', 'y'), 1, 0)) > 0.5 AS promoted
FROM (SELECT *, if(price_units = 'KG', item_weight, item_qty) AS quantity FROM core_transactions)
WHERE item_no IS NOT NULL AND selling_retail_amt > 0 AND quantity > 0
GROUP BY ALL
