-- uses: core_transactions
SELECT DISTINCT customer_card_id, 1 AS in_scope
FROM core_transactions WHERE selling_retail_amt > 0 AND calendar_dt >= DATE '2019-08-01'
