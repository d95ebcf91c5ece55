SELECT *, min(load_dt) OVER same_line AS first_load_dt, count(DISTINCT load_dt) OVER same_line AS loads
FROM txn_lines
WINDOW same_line AS (PARTITION BY transaction_rk, line_no)
QUALIFY row_number() OVER (
    PARTITION BY transaction_rk, line_no
    ORDER BY load_dt DESC, calendar_dt, transaction_tm, customer_sk, customer_card_sk,
             retail_outlet_location_sk, item_sk, item_qty, item_weight, selling_retail_amt,
             promo_sales_ind_cd) = 1
