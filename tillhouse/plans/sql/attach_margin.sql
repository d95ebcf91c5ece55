-- uses: core_transactions
SELECT transaction_rk, year_wk, item_no, national_banner_desc, price_units, item_qty, item_weight,
       net_price, e2e_margin
FROM core_transactions
