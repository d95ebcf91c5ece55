-- uses: card_holders
SELECT transaction_rk, line_no, calendar_dt, customer_sk, customer_card_sk, selling_retail_amt,
       customer_card_id
FROM txn_lines JOIN card_holders ON card_key = customer_card_sk
