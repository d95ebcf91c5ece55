-- uses: core_transactions
SELECT DISTINCT customer_card_id, (customer_card_id IN (
    SELECT customer_card_id FROM core_transactions WHERE calendar_dt >= DATE '2021-06-03'
    EXCEPT SELECT customer_card_id FROM core_transactions WHERE calendar_dt < DATE '2021-06-03'
))::INTEGER AS is_new
FROM card_map WHERE customer_card_id IS NOT NULL
