-- uses: core_transactions
SELECT DISTINCT customer_card_id, 1 AS is_active
FROM core_transactions WHERE selling_retail_amt > 0 AND calendar_dt >= DATE '2021-05-06'
